"""The forecast holds its bounds, and the backtest follows its trades."""

import math
from statistics import median

from tickwise.plans.forecast import backtest, predict_next_close


def test_backtest_holds_from_buy_to_sell(spark):
    # Made-up signals: bought at 10, still held at a second buy, sold at 15; "odd" has a close of zero.
    rows = [("a", i, float(c), p) for i, (c, p) in enumerate(
        [(8, "sell"), (10, "buy"), (12, "buy"), (11, "hold"), (15, "sell"), (30, "hold"), (20, "buy")])]
    rows += [("one", 0, 5.0, "buy"), ("odd", 0, 0.0, "buy"), ("odd", 1, 4.0, "sell")]
    found = {r["symbol"]: tuple(r)[1:] for r in backtest(
        spark.createDataFrame(rows, "symbol string, batch_id long, last_close double, position string")).collect()}
    assert found["a"][:3] == (7, 2, 1) and math.isclose(found["a"][3], 1.5) and found["a"][4] == 2.5
    assert found["one"] == (1, 1, 0, 1.0, 1.0) and found["odd"] == (2, 1, 1, None, None)


def test_forecast_is_about_as_close_as_the_last_close_or_closer(spark, sf0001):
    rows = predict_next_close(spark, sf0001).collect()
    assert rows and all(r["predicted_close"] is not None and math.isfinite(r["predicted_close"]) for r in rows)
    known = [r for r in rows if r["next_close"] is not None]
    missed = median(abs(r["predicted_close"] - r["next_close"]) for r in known)
    assert len(known) < len(rows) and missed <= 1.5 * median(abs(r["last_close"] - r["next_close"]) for r in known)
