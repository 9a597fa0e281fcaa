"""Plan shapes that keep the queries scalable: one parse per message, no window over a whole symbol's
rows, no self-join for the previous statistic, and column pruning at the scan."""

import re

import pytest

from tickwise.plans import files, history, messages, statistics
from tickwise.sources import messages as msg
from tickwise.sources.topics import subscribe_pattern

WINDOW = re.compile(r"Window \[(.*?)\], \[([^\]]*)\], \[([^\]]*)\]")


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_each_message_is_parsed_once(spark, sf0001):
    raw = subscribe_pattern(spark.read.parquet(f"{sf0001}/bar_messages.parquet"))
    plan = executed_plan(msg.decode_bar_messages(raw).filter("volume > 0"))
    assert plan.count("from_json(") == 1


INDEXES = {"batch_id", "rollup_id", "period_index", "seq_no"}


@pytest.mark.parametrize("query", [history.price_signals, messages.topic_signals, files.file_signals,
                                   history.rollup_signals, statistics.rollup_signal_job, history.weekly_signals,
                                   statistics.single_state_signals, messages.late_bar_report])
def test_no_window_spans_a_whole_symbol_of_rows(spark, sf0001, query):
    plan = executed_plan(query(spark, sf0001))
    windows = WINDOW.findall(plan)
    assert windows
    for _, partition, order in windows:
        keys = [k.split("#")[0] for k in partition.split(", ") if k]
        # Windows over the rows are split by chunk; pairing windows are keyed by a dense index and hold
        # two rows; a window keyed by the symbol alone runs over the small per-chunk table, by chunk.
        by_chunk = "_chunk" in keys
        pairing = bool(keys) and keys[-1] in INDEXES
        over_chunk_table = order.startswith("_chunk")
        assert by_chunk or pairing or over_chunk_table, (partition, order)


@pytest.mark.parametrize("query", [history.price_signals, messages.topic_signals, statistics.signal_job,
                                   history.weekly_signals])
def test_previous_statistic_needs_no_join_of_the_rows(spark, sf0001, query):
    plan = executed_plan(query(spark, sf0001))
    assert "SortMergeJoin" not in plan
    # The only join left is the broadcast of the small per-chunk offsets.
    for join in re.findall(r"BroadcastHashJoin \[([^\]]*)\]", plan):
        assert "_chunk" in join


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = executed_plan(history.batch_count(spark, sf0001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("adj_close" not in s and "timestamp" not in s for s in schemas)
    plan = executed_plan(messages.approx_symbols_per_topic(spark, sf0001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("value" not in s and "offset" not in s for s in schemas)
