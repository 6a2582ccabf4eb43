"""Turn ARC files, the older web archive format, into WARC files, and read both.

An archive is read through Spark's text source, so it may lie on any storage
that Spark reads: a task gets the lines of a file in order, puts them together
again and cuts records out by their declared lengths.  It holds one record at
a time, not a file.  Archives are compressed as a rule, and then one task
reads a file; a plain one that Spark would split is refused.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

BATCH_BYTES = 8 << 20
#: Fields of a record's first line, by the version that the file's first record declares.
ARC_FIELDS = {
    b"1": ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    b"2": ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset", "Filename", "Archive-length"],
}
RECORDS = "record_id string, type string, url string, date string, ip string, content_type string, truncated boolean, payload_digest string, payload_bytes long, head binary, payload binary"
WARC_RECORDS = "record_id string, type string, url string, date string, content_type string, refers_to string, refers_to_url string, refers_to_date string, payload_digest string, payload_bytes long, intact boolean, payload binary"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END_OF_HEAD = re.compile(rb"\r?\n\r?\n")


class Source:
    """The bytes of one file, read from its start to its end."""

    def __init__(self, chunks: Iterator[bytes]):
        self.chunks, self.data, self.at = chunks, b"", 0

    def more(self, size: int) -> bool:
        """Hold size more bytes, if the file has them."""
        held = len(self.data) - self.at
        if held < size:
            parts = [self.data[self.at :]]
            while held < size and (chunk := next(self.chunks, None)) is not None:
                parts.append(chunk)
                held += len(chunk)
            self.data, self.at = b"".join(parts), 0
        return held >= size

    def take(self, size: int) -> bytes:
        self.more(size)
        self.at += size
        return self.data[self.at - size : self.at]

    def line(self) -> bytes | None:
        """The next line with its end, or None after the last one; chunks end with a line."""
        return self.take(self.data.index(b"\n", self.at) + 1 - self.at) if self.more(1) else None


def lines(spark: SparkSession, path: str) -> DataFrame:
    """file (a number) and value: each line of the archives under path, byte for byte."""
    whole = F.assert_true(F.col("_metadata.file_block_length") == F.col("_metadata.file_size"), F.lit("compress plain archives, or raise spark.sql.files.maxPartitionBytes above their size"))
    text = spark.read.option("lineSep", "\n").text(path).where(whole.isNull())
    return text.select(F.xxhash64("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("value"))


def parsed(spark: SparkSession, path: str, records: Callable[[Source, int], Iterator[tuple]], schema: str) -> DataFrame:
    """Rows that records(source, file) makes of each file under path."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
        for batch in batches:
            for file, values in groupby(zip(batch["file"].to_pylist(), batch["value"].to_pylist()), key=lambda row: row[0]):
                yield file, b"\n".join([*(value for _, value in values), b""])

    columns = spark.createDataFrame([], schema).schema.names

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, run in groupby(chunks(batches), key=lambda row: row[0]):
            rows, size = [], 0
            for row in records(Source(chunk for _, chunk in run), file):
                rows.append(row)
                size += 500 + sum(len(value) for value in row[-2:] if isinstance(value, bytes))
                if size > BATCH_BYTES:
                    yield batch_of(rows)
                    rows, size = [], 0
            yield batch_of(rows)

    types = [{"boolean": pa.bool_(), "long": pa.int64(), "binary": pa.binary()}.get(field.split()[1], pa.string()) for field in schema.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)], columns)

    return lines(spark, path).mapInArrow(each, schema)


def plain(value: bytes) -> str | None:
    """A header value as text; "-" and nothing stand for none."""
    text = value.decode("utf-8", "replace").strip()
    return None if text in ("", "-") else text


def arc_record(source: Source, first: bytes, fields: list[str]) -> dict[str, bytes] | None:
    """Values of a record's first line by field, or None if it is not one."""
    values = first.rstrip(b"\r\n").rsplit(b" ", len(fields) - 1)
    found = dict(zip(fields, values))
    return found if len(values) == len(fields) and re.fullmatch(rb"\d{14}", found["Archive-date"]) and found["Archive-length"].isdigit() else None


def arc_records(source: Source, file: int) -> Iterator[tuple]:
    """Rows of RECORDS.  Bytes between records that belong to none become a record of type metadata."""
    number, fields, lost = 0, None, []

    def row(kind: str, url: str | None, date: str | None, ip: str | None, content_type: str | None, truncated: bool, head: bytes, payload: bytes) -> tuple:
        own = uuid.UUID(bytes=sha256(f"{file} {number} {url} {date}".encode()).digest()[:16], version=4)
        return f"<urn:uuid:{own}>", kind, url, date, ip, content_type, truncated, sha256(payload).hexdigest(), len(payload), head, payload

    def unread() -> Iterator[tuple]:
        if lost:
            yield row("metadata", None, None, None, "application/octet-stream", True, b"", b"".join(lost))
            lost.clear()

    while (first := source.line()) is not None:
        if not lost and not first.strip():
            continue
        found = next((r for names in ([fields] if fields else ARC_FIELDS.values()) if (r := arc_record(source, first, names))), None)
        if found is None:
            lost.append(first)
            continue
        yield from unread()
        number += 1
        size = int(found["Archive-length"])
        block = source.take(size)
        url, date, kind = plain(found["URL"]), found["Archive-date"].decode(), "resource"
        date = f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:]}Z"
        head = END_OF_HEAD.search(block) if block[:5] == b"HTTP/" else None
        if found["URL"].startswith(b"filedesc:"):
            kind, declared = "warcinfo", block.split(b"\n", 2)
            fields = declared[1].decode("ascii", "replace").split() if len(declared) > 2 else ARC_FIELDS.get(block[:1])
            fields = fields if fields and {"URL", "Archive-date", "Archive-length"} <= set(fields) else ARC_FIELDS.get(block[:1])
        elif head:
            kind = "response"
        cut = head.end() if head else 0
        yield row(kind, url, date, plain(found["IP-address"].replace(b"0.0.0.0", b"-")), plain(found["Content-type"]), len(block) < size, block[:cut], block[cut:])
    yield from unread()


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the ARC files under path, as the WARC records that they become.

    The first record of a file declares its version and the fields of all
    later first lines.  Each record gets an id that follows from its file and
    place, so reading again gives the same ids.  head holds the HTTP headers
    of a response and payload the rest; digests are SHA-256 of the payload.
    A record that ends before its declared length is marked truncated.  An
    empty file has no records.
    """
    return parsed(spark, path, arc_records, RECORDS)


def with_revisits(records: DataFrame, least: int = 100, spread: int = 16) -> DataFrame:
    """Mark responses whose payload an earlier response has.

    Of responses with equal payloads of least bytes or more, the earliest (ties
    by url, then id) stays a response.  The others become revisits of it, with
    refers_to, refers_to_url and refers_to_date, and lose their payload.

    The rows of one payload are dealt over spread tasks, so that a payload which
    a third of all records have is no task's work alone.
    """
    able = (F.col("type") == "response") & (F.col("payload_bytes") >= least) & ~F.col("truncated")
    order = F.struct("date", "url", "record_id")
    firsts = records.where(able).groupBy("payload_digest").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    firsts = firsts.select(F.col("payload_digest").alias("same"), "first", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("share"))
    key = F.when(able, F.col("payload_digest")).otherwise(F.col("record_id"))
    dealt = records.withColumn("same", key).withColumn("share", F.pmod(F.xxhash64("record_id"), F.lit(spread)).cast("int"))
    joined = dealt.join(firsts, ["same", "share"], "left")
    again = F.coalesce(F.col("first.record_id") != F.col("record_id"), F.lit(False))
    refers = [F.when(again, F.col(f"first.{c}")).alias(name) for c, name in (("record_id", "refers_to"), ("url", "refers_to_url"), ("date", "refers_to_date"))]
    own = {"type": F.when(again, "revisit").otherwise(F.col("type")), "payload": F.when(~again, F.col("payload"))}
    return joined.select(*[own.get(c, F.col(c)).alias(c) for c in records.columns], *refers)


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as compressed WARC 1.1 files, one for each partition.

    Besides the standard fields, Payload-Length gives the length of the whole
    payload, also where a revisit leaves it out.
    """
    http = F.col("type").isin("response", "revisit")
    block = F.concat("head", F.coalesce("payload", F.lit(b"")))
    size = F.octet_length(block).cast("string")

    def field(name: str, value: Column | str) -> Column:
        value = F.col(value) if isinstance(value, str) else value
        return F.concat(F.lit(f"{name}: "), F.translate(value, "\r\n", ""))

    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), field("WARC-Type", "type"), field("WARC-Record-ID", "record_id"), field("WARC-Date", F.coalesce("date", F.lit("1970-01-01T00:00:00Z"))),
        field("WARC-Target-URI", F.when(F.col("type") != "warcinfo", F.col("url"))), field("WARC-IP-Address", "ip"),
        field("WARC-Refers-To", "refers_to"), field("WARC-Refers-To-Target-URI", "refers_to_url"), field("WARC-Refers-To-Date", "refers_to_date"),
        field("WARC-Profile", F.when(F.col("type") == "revisit", IDENTICAL)), field("WARC-Truncated", F.when(F.col("truncated"), "unspecified").when(F.col("type") == "revisit", "length")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")), field("Payload-Length", F.col("payload_bytes").cast("string")),
        field("Content-Type", F.when(http, "application/http;msgtype=response").otherwise(F.coalesce("content_type", F.lit("application/octet-stream")))), field("Content-Length", size), F.lit("\r\n"))
    # A cast from binary to string keeps every byte, and each record ends as each row does.
    records.select(F.concat(head.cast("binary"), block).cast("string")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def warc_records(content: bool) -> Callable[[Source, int], Iterator[tuple]]:
    def records(source: Source, file: int) -> Iterator[tuple]:
        while (line := source.line()) is not None:
            if not line.startswith(b"WARC/"):
                continue
            fields = {}
            while (line := source.line()) is not None and line.strip():
                name, _, value = line.partition(b":")
                fields[name.strip().lower().decode("ascii", "replace")] = value.decode("utf-8", "replace").strip()
            size, get, kind = int(fields.get("content-length", 0)), fields.get, fields.get("warc-type")
            block = source.take(size)
            head = END_OF_HEAD.search(block) if get("content-type", "").startswith("application/http") else None
            payload = block[head.end() :] if head else block
            digest, declared = sha256(payload).hexdigest(), get("warc-payload-digest", "").removeprefix("sha256:") or None
            measured = (declared, int(get("payload-length", -1)), None) if kind == "revisit" else (digest, len(payload), len(block) == size and declared in (None, digest))
            yield get("warc-record-id"), kind, get("warc-target-uri"), get("warc-date"), get("content-type"), get("warc-refers-to"), get("warc-refers-to-target-uri"), get("warc-refers-to-date"), *measured, payload if content and kind != "revisit" else None

    return records


def read_warc(spark: SparkSession, path: str, content: bool = True) -> DataFrame:
    """The records of the WARC files under path.

    payload_digest (SHA-256) and payload_bytes are measured on the payload, and
    intact tells whether it has the declared digest and length.  For revisits
    both are as declared, and intact and payload are null.  Without content,
    payload is null for all.
    """
    return parsed(spark, path, warc_records(content), WARC_RECORDS)


def convert(spark: SparkSession, arc_path: str, warc_path: str, least: int = 100) -> None:
    """Write the ARC files under arc_path as WARC files, equal payloads of least bytes and more only once.

    Nothing is left out: stretches of a file that no first line explains
    become metadata records.
    """
    write_warc(with_revisits(read_arc(spark, arc_path), least), warc_path)
