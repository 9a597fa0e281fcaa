import re
import time

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from corpus import documents
from tickwise.llm.personal_data import beliefs, find_personal_data, fixed_spans, loose_candidates


def luhn(digits):
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def plain_spans(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    ]
    found = [(m.start(), n, m.end(), kind) for n, (kind, rule, right) in enumerate(rules) for m in re.finditer(rule, text) if right(m[0])]
    return [(a, b, kind) for a, _, b, kind in sorted(found)]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(["a", "é", "@", ".", "-", " ", "+", "1", "0042", "255", "4111 1111 1111 1111", "x@y.zz", "1.2.3.4", "(", "\n", "+1 555 010 9999"]), max_size=14))
def test_fixed_kinds_equal_the_plain_patterns(parts):
    assert fixed_spans("".join(parts)) == plain_spans("".join(parts))


def test_long_runs_take_linear_time():
    for run in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "+1" * 150_000, "a@" * 150_000, "+1" + " " * 300_000):
        fixed_spans(run)


def test_long_secrets_are_candidates_as_a_whole():
    # Made-up tokens: one of 300 characters, one whose first digit comes late, and a very long one.
    for secret in ("aB3" * 100, "aBcD" * 15 + "7x", "aB" * 150_000 + "1"):
        assert [c[:3] for c in loose_candidates(f"token {secret}.", [])] == [(6, 6 + len(secret), "secret")]
    assert loose_candidates("1 " + "no-digit-" * 50, []) == []


def test_labelers_add_spans_and_fixed_ones_stay(spark):
    # Credentials and numbers below are made up.
    secrets = [(i, f'é token = "{i:08d}{"ab12cd34" * 4}" and mail me{i}@example.org') for i in range(60)]
    plain = [(i, f"a plain-word-with-many-parts-{i}-in-it/and/more_parts_20") for i in range(100, 160)]
    odd = [(200, None), (201, ""), (None, "ip 10.0.0.1"), (None, "ip 10.0.0.1")]
    rows = find_personal_data(documents(spark, secrets + plain + odd, fixed=1, spans="x")).collect()
    assert len(rows) == 124
    for row in rows:
        kinds = [s["kind"] for s in row["spans"]]
        assert [s for s in row["spans"] if s["kind"] in ("email", "ip", "card", "phone")] == row["fixed"]
        if row["doc_id"] is None:
            assert kinds == ["ip"]
        elif row["doc_id"] < 60:
            assert kinds == ["secret", "email"] and row["spans"][0]["start"] == 11
        else:
            assert kinds == []
    assert find_personal_data(documents(spark, [])).collect() == []


def test_votes_that_agree_are_believed():
    belief = beliefs(["+++0", "-00-", "+0+0", "-000"], np.array([50.0, 80, 30, 40]))
    assert belief[0] > 0.9 and belief[2] > 0.8 and belief[1] < 0.1 and belief[3] < 0.3


def test_a_long_list_of_numbers_takes_linear_time():
    """Made-up phone numbers, 1 MB of them."""
    text = "\n".join(f"call 212-555-{i % 10_000:04d}" for i in range(60_000))
    start = time.process_time()
    assert len(loose_candidates(text, fixed_spans(text))) == 60_000
    assert time.process_time() - start < 20
