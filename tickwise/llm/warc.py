r"""Web archives whose repeated payloads are stored once.

Headers are shuffled by payload digest. The record with the largest id of each
digest is the response that keeps the payload; every other record becomes a
revisit that refers to it. Payloads below ``min_bytes`` are always kept.

Archives are written by Spark's text writer, with the blank line between records
as its line separator, so each file is a plain or gzip-compressed WARC 1.1 file,
committed as a whole and written anew when an executor is lost. They are read
back record by record from each file's content lengths.

Defined results: a null payload is an empty one, a null id is written as ``-`` and
counts as the smallest. Rows that repeat id and payload have equal records, all
responses when the id is the largest of its digest.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_END = "\r\n\r\n"
_FIELDS = "record_id long, uri string, record_type string, refers_to long, digest string, payload_bytes long"
_CHUNK = 1 << 20


def resolve_revisits(headers: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """``headers`` (``record_id``, ``digest``, ``payload_bytes``, more) with ``refers_to``:
    the id of the response that holds the same payload, null for responses."""
    kept = headers.where(F.col("payload_bytes") >= min_bytes).groupBy("digest").agg(
        F.max("record_id").alias("__original"), F.min(F.coalesce("record_id", F.lit(-1))).alias("__least")
    )
    shared = kept.where(~F.col("__original").eqNullSafe(F.col("__least"))).select(F.col("digest").alias("__digest"), "__original")
    joined = headers.join(shared, (headers["digest"] == F.col("__digest")) & (F.col("payload_bytes") >= min_bytes), "left")
    other = ~F.col("record_id").eqNullSafe(F.col("__original"))
    return joined.withColumn("refers_to", F.when(other, F.col("__original"))).drop("__digest", "__original")


def write_archives(pages: DataFrame, path: str, id_column: str, uri_column: str, payload_column: str,
                   min_bytes: int = 1000, records_per_file: int = 5000) -> None:
    """Write one record per row of ``pages`` to gzip-compressed archives in the folder ``path``."""
    payload = F.coalesce(F.col(payload_column), F.lit(""))
    rows = pages.select(
        F.col(id_column).cast("long").alias("record_id"), F.col(uri_column).alias("uri"),
        F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).cast("long").alias("payload_bytes"), payload.alias("payload"),
    )
    revisits = resolve_revisits(rows.select("record_id", "digest", "payload_bytes"), min_bytes).where("refers_to IS NOT NULL")
    revisits = revisits.select(F.col("record_id").alias("__id"), F.col("digest").alias("__digest"), "refers_to").distinct()
    rows = rows.join(revisits, rows["record_id"].eqNullSafe(F.col("__id")) & (rows["digest"] == F.col("__digest")), "left")
    revisit = F.col("refers_to").isNotNull()

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    def record(number: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(number.cast("string"), F.lit("-")), F.lit(">"))

    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", record(F.col("record_id"))),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("uri", F.lit("")), r"[\r\n]", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", record(F.col("refers_to"))),
        )).otherwise(F.lit("")),
        line("Content-Length", F.when(revisit, F.lit("0")).otherwise(F.col("payload_bytes").cast("string"))),
        F.lit("\r\n"),
    )
    text = F.concat(header, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    rows.select(text.alias("value")).write.option("lineSep", _END).option("compression", "gzip").option(
        "maxRecordsPerFile", records_per_file
    ).text(path)


class _Unzipped:
    """Reads a gzip or plain file held in memory, one chunk of its text at a time."""

    def __init__(self, content: bytes):
        self.zipped = content[:2] == b"\x1f\x8b"
        self.rest, self.unzip, self.text = memoryview(content), zlib.decompressobj(31), bytearray()

    def more(self) -> bool:
        if not self.rest and not (self.zipped and self.unzip.unconsumed_tail):
            return False
        if not self.zipped:
            self.text += self.rest[:_CHUNK]
            self.rest = self.rest[_CHUNK:]
            return True
        fed = self.unzip.unconsumed_tail or self.rest[:_CHUNK]
        if not self.unzip.unconsumed_tail:
            self.rest = self.rest[_CHUNK:]
        self.text += self.unzip.decompress(fed, _CHUNK)
        if self.unzip.eof and (self.unzip.unused_data or self.rest):  # the next member of the file
            self.rest = memoryview(self.unzip.unused_data + bytes(self.rest))
            self.unzip = zlib.decompressobj(31)
        return True

    def until(self, mark: bytes) -> bytes | None:
        at = 0
        while (found := self.text.find(mark, at)) < 0:
            at = max(0, len(self.text) - len(mark) + 1)
            if not self.more():
                return None
        return self.take(found + len(mark))

    def take(self, size: int) -> bytes:
        while len(self.text) < size and self.more():
            pass
        taken = bytes(self.text[:size])
        del self.text[:size]
        return taken


def _records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and the payload of each record of an archive."""
    file = _Unzipped(content)
    while (head := file.until(_END.encode())) is not None:
        fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:] if ": " in x)
        yield fields, file.take(int(fields["Content-Length"]))
        file.take(len(_END))


def _number(record: str | None) -> int | None:
    return None if record is None or record == "<urn:page:->" else int(record.removeprefix("<urn:page:").removesuffix(">"))


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """One row per record of the archives in the folder ``path``, with the digest
    and size of the full payload. A revisit's size comes from its response.

    ``with_payload`` adds the binary ``payload`` of responses, null for revisits.
    """
    fields = _FIELDS + ", payload binary" * with_payload

    names = [field.split()[0] for field in fields.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()][: len(names)]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    def parse(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for file in files:
            for content in file.column(0):
                for head, payload in _records(content.as_py()):
                    kind = head["WARC-Type"]
                    response = kind == "response"
                    row = (
                        _number(head["WARC-Record-ID"]), head.get("WARC-Target-URI", ""), kind, _number(head.get("WARC-Refers-To")),
                        hashlib.sha1(payload).hexdigest() if response else head["WARC-Payload-Digest"].removeprefix("sha1:"),
                        len(payload) if response else None, payload if response else None,
                    )
                    rows.append(row[: len(names)])
                    held += len(payload) * with_payload
                    if len(rows) >= 5000 or held >= 16 * _CHUNK:
                        yield batch(rows)
                        rows, held = [], 0
        if rows:
            yield batch(rows)

    records = spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, fields)
    sizes = records.where("record_type = 'response'").groupBy(F.col("digest").alias("__digest")).agg(F.max("payload_bytes").alias("__bytes"))
    joined = records.join(sizes, records["digest"] == F.col("__digest"), "left")
    return joined.withColumn("payload_bytes", F.coalesce("payload_bytes", "__bytes")).drop("__digest", "__bytes")
