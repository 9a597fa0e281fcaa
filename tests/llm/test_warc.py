import gzip
import hashlib
from collections import Counter
from datetime import datetime, timezone

import pytest

from tickwise.llm.warc import _records, read_archives, write_archives

BIG = "<p>é\r\n\r\nWARC/1.1\r\n" + "x" * 1500
PAGES = [(1, "u", BIG), (2, "u\r\nX: 1", BIG), (3, None, BIG), (4, "u", "small"), (5, "u", "small"), (6, "u", None), (7, "u", ""), (8, "u", BIG + "y"), (8, "u", BIG + "y"), (None, "u", BIG)]


def test_round_trip_keeps_repeated_payloads_once(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    write_archives(pages, f"{tmp_path}/w", "page_id", "url", "html", records_per_file=2)
    rows = read_archives(spark, f"{tmp_path}/w", with_payload=True).collect()
    expected = []
    for number, _, html in PAGES:
        body = (html or "").encode()
        revisit = html == BIG and number != 3
        expected.append((number, len(body), hashlib.sha1(body).hexdigest(), "revisit" if revisit else "response", 3 if revisit else None, None if revisit else body))
    got = [(r["record_id"], r["payload_bytes"], r["digest"], r["record_type"], r["refers_to"], None if r["payload"] is None else bytes(r["payload"])) for r in rows]
    assert Counter(got) == Counter(expected)


def test_every_record_has_the_date_of_writing(spark, tmp_path):
    before = datetime.now(timezone.utc).replace(microsecond=0)
    write_archives(spark.createDataFrame(PAGES[:4], "page_id long, url string, html string"), f"{tmp_path}/w", "page_id", "url", "html")
    heads = [head for file in tmp_path.glob("w/*.gz") for head, _ in _records(file.read_bytes())]
    assert len(heads) == 4
    assert all(before <= datetime.fromisoformat(head["WARC-Date"]) <= datetime.now(timezone.utc) for head in heads)


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/w", "page_id", "url", "html")
    assert read_archives(spark, f"{tmp_path}/w").collect() == []


@pytest.mark.parametrize("pack", [bytes, gzip.compress, lambda b: b"".join(gzip.compress(b[i : i + 700]) for i in range(0, len(b), 700))])
def test_reads_plain_gzip_and_member_by_member_files(pack):
    bodies = [b"a" * 5_000_000, b"", b"b\r\n\r\nc"]
    data = b"".join(b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(b), b) for b in bodies)
    assert [payload for _, payload in _records(pack(data))] == bodies
