"""WARC archives of captured pages: writing them, and putting their payloads together again."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostpulse.llm.common import join_groups, join_ids
from hostpulse.session import new_work_dir
from hostpulse.sources.tables import read_table

# Bytes of a record's block; a longer one continues in further records.
SEGMENT_BYTES = 32 * 1024
# Bytes of a chunk of the transfer coding.
CHUNK_BYTES = 8 * 1024
# Bounds the size of an archive, which is read by one task.
RECORDS_PER_ARCHIVE = 20_000
# Bytes of an archive that are decompressed at once, and records passed on at once.
READ_BYTES = 1 << 20
RECORDS_AT_ONCE = 200

RECORD_COLUMNS = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, origin_id string, segment int, total_length long, block binary"
# The header of a record that each of the first columns comes from.
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
    "origin_id": "warc-segment-origin-id",
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of a binary or text column in upper-case base32, as archives write digests."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _pieces(data: Column, size: int) -> Column:
    """Array of the consecutive pieces of ``size`` bytes of a binary column; none if it is empty."""
    starts = F.when(F.octet_length(data) > 0, F.sequence(F.lit(1), F.octet_length(data), F.lit(size))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: F.substring(data, at, F.lit(size)))


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing if the value is null; line breaks in the value are percent-encoded."""
    safe = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", least_bytes: int = 0) -> None:
    """Write a record for every row of ``pages`` to compressed WARC archives in the new folder ``path``.

    The payload is an HTTP response body in chunked transfer coding; null counts
    as empty. Of equal payloads of at least ``least_bytes`` bytes, the row with
    the largest id is written in full and the others as revisits that refer to
    it. A block longer than SEGMENT_BYTES is continued in further records. Rows
    without an id are written in full. Where several rows share an id, or have
    none, their records get names of their own beside it, so each comes back; a
    reference to such an id names the id alone. An empty table writes no records.
    """
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("bytes", F.octet_length("payload")).withColumn("digest", base32_sha1(F.col("payload")))
    digests = rows.where((F.col("bytes") >= least_bytes) & F.col("id").isNotNull()).select("id", "digest").checkpoint()
    groups = digests.groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1").checkpoint()
    revisits = join_groups(digests, groups, "digest", "n", "id").where("id <> first")
    # Several rows may share an id, so a revisit is told by its id and payload.
    revisits = revisits.select(F.struct("id", "digest").alias("key"), "first").distinct().checkpoint()
    rows = join_ids(rows.withColumn("key", F.struct("id", "digest")), revisits, "key", "left").drop("key")
    shared = rows.groupBy("id").count().where("count > 1 AND id IS NOT NULL").select("id", F.lit(True).alias("shared")).checkpoint()
    rows = join_ids(rows, shared, "id", "left")
    rows = rows.withColumn("own", F.when(F.col("id").isNull() | F.col("shared"), F.concat(F.lit("-copy:"), F.expr("uuid()"))).otherwise(""))

    urn = lambda c, own=F.lit(""): F.concat(F.lit("<urn:capture"), own, F.lit(":"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    chunk = lambda c: F.concat(F.hex(F.octet_length(c)).cast("binary"), F.lit(b"\r\n"), c, F.lit(b"\r\n"))
    body = F.aggregate(F.transform(_pieces(F.col("payload"), CHUNK_BYTES), chunk), F.lit(b""), lambda a, b: F.concat(a, b), lambda a: F.concat(a, F.lit(b"0\r\n\r\n")))
    start = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    repeated = F.col("first").isNotNull()
    # A revisit keeps the response's headers, with the length of the payload that it leaves out.
    block = F.when(repeated, F.concat(F.lit(f"{start}Content-Length: "), F.col("bytes").cast("string"), F.lit("\r\n\r\n")).cast("binary"))
    block = block.otherwise(F.concat(F.lit(f"{start}Transfer-Encoding: chunked\r\n\r\n".encode()), body))
    rows = rows.withColumn("block", block).select("*", F.posexplode(_pieces(F.col("block"), SEGMENT_BYTES)).alias("at", "part"))

    first, parts = F.col("at") == 0, F.ceil(F.octet_length("block") / SEGMENT_BYTES)
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(~first, "continuation").when(repeated, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.when(first, urn(F.col("id"), F.col("own"))).otherwise(urn(F.concat_ws(":", "id", "at"), F.col("own")))),
        _header("WARC-Date", F.lit(datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), "digest"))),
        _header("WARC-Profile", F.when(repeated, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _header("WARC-Refers-To", F.when(repeated, urn(F.col("first")))),
        _header("WARC-Segment-Number", F.when(parts > 1, F.col("at") + 1)),
        _header("WARC-Segment-Origin-ID", F.when(~first, urn(F.col("id"), F.col("own")))),
        _header("WARC-Segment-Total-Length", F.when((parts > 1) & (F.col("at") == parts - 1), F.octet_length("block"))),
        _header("Content-Type", F.when(first, "application/http; msgtype=response")),
        _header("Content-Length", F.octet_length("part")),
        F.lit("\r\n"),
    )
    # Two line breaks end a record, so the text writer's separator makes valid archives of the raw bytes.
    records = rows.select(F.concat(header.cast("binary"), "part").cast("string").alias("value"))
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(path)


def _decompressed(data: bytes) -> Iterator[bytes]:
    """The content of an archive, compressed as one gzip member or many, or not at all."""
    if data[:2] != b"\x1f\x8b":
        yield data
        return
    while data:
        member = zlib.decompressobj(wbits=31)
        while not member.eof and (data or member.unconsumed_tail):
            yield member.decompress(member.unconsumed_tail or data, READ_BYTES)
            data = b"" if not member.eof else data
        data = member.unused_data


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record in an archive."""
    source, held = _decompressed(data), bytearray()

    def filled(enough) -> bool:
        while not enough():
            more = next(source, None)
            if more is None:
                return False
            held.extend(more)
        return True

    while filled(lambda: b"\r\n\r\n" in held):
        end = held.index(b"\r\n\r\n")
        version, *lines = held[:end].decode("utf-8", "replace").lstrip("\r\n").split("\r\n")
        if not re.fullmatch(r"WARC/\d+\.\d+", version):
            raise ValueError(f"not a WARC record: {version[:80]!r}")
        headers = {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
        stop = end + 4 + int(headers["content-length"])
        if not filled(lambda: len(held) >= stop):
            raise ValueError(f"record {headers.get('warc-record-id')} is cut off")
        yield headers, bytes(held[end + 4 : stop])
        filled(lambda: len(held) >= stop + 4)
        del held[: stop + 4]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in ``path``, as RECORD_COLUMNS; an archive is parsed as a stream by one task."""

    def of_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string()] * 6 + [pa.int32(), pa.int64(), pa.binary()]
        names = [*HEADERS, "block"]
        as_batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for headers, block in parse_records(content.as_py()):
                    found = {c: headers.get(h) for c, h in HEADERS.items()}
                    found |= {c: found[c] and int(found[c]) for c in ("segment", "total_length")}
                    rows.append((*found.values(), block))
                    if len(rows) == RECORDS_AT_ONCE:
                        yield as_batch(rows)
                        rows = []
                if rows:
                    yield as_batch(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(of_archives, RECORD_COLUMNS)


def reassemble(records: DataFrame) -> DataFrame:
    """``records`` with each segmented block in one piece, under its first record's headers.

    Continuations are grouped by the record that they continue and put in the
    order of their numbers. ``complete`` is false, and ``block`` is null, where a
    segment is missing or repeated, or the total length is not the stated one.
    Only segmented blocks are shuffled.
    """
    headers = ["record_id", "record_type", "target_uri", "refers_to", "payload_digest"]
    whole = records.where("segment IS NULL").select(*headers, "block", F.lit(True).alias("complete"))
    parts = records.where("segment IS NOT NULL").withColumn("origin", F.coalesce("origin_id", "record_id"))
    parts = parts.groupBy("origin").agg(
        F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("parts"),
        F.max("total_length").alias("total"),
        F.min(F.when(F.col("segment") == 1, F.struct(*headers))).alias("first"),
    )
    joined = F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p["block"]))
    in_order = F.transform("parts", lambda p: p["segment"]) == F.sequence(F.lit(1), F.size("parts"))
    parts = parts.withColumn("block", joined).withColumn("complete", F.coalesce(in_order & (F.octet_length("block") == F.col("total")), F.lit(False)))
    block = F.when(F.col("complete"), F.col("block")).alias("block")
    names = [F.coalesce("first.record_id", "origin").alias("record_id"), *[F.col(f"first.{h}") for h in headers[1:]]]
    return whole.unionByName(parts.select(*names, block, "complete"))


def http_payload(message: bytes) -> tuple[bytes, int]:
    """The body of an HTTP message without its transfer coding, and the length that the message states or has."""
    head, _, body = message.partition(b"\r\n\r\n")
    headers = {n.strip().lower(): v.strip().lower() for n, _, v in (x.partition(b":") for x in head.split(b"\r\n")[1:])}
    if headers.get(b"transfer-encoding") != b"chunked":
        return body, int(headers.get(b"content-length", len(body)))
    chunks, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].partition(b";")[0], 16)
        if not size:
            break
        chunk = body[line + 2 : line + 2 + size]
        if len(chunk) < size:
            raise ValueError("a chunk is cut off")
        chunks.append(chunk)
        at = line + 4 + size
    payload = b"".join(chunks)
    return payload, len(payload)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """``(id, url, record_type, refers_to, payload_digest, payload, payload_bytes, complete)`` of the captures in ``path``.

    Segments are joined and transfer codings removed. Of a revisit, ``payload``
    is empty, and length and digest are those of the payload that it refers to.
    Ids are text, as archives hold them.
    """
    found = reassemble(read_records(spark, path)).where(F.col("record_type").isin("response", "revisit"))
    columns = ["record_id", "target_uri", "record_type", "refers_to", "payload_digest", "complete", "block"]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = [http_payload(b) if b is not None else (None, None) for b in batch.column(6).to_pylist()]
            payloads, lengths = zip(*bodies) if bodies else ((), ())
            yield pa.RecordBatch.from_arrays([*batch.columns[:6], pa.array(payloads, pa.binary()), pa.array(lengths, pa.int64())], [*columns[:6], "payload", "payload_bytes"])

    schema = "record_id string, target_uri string, record_type string, refers_to string, payload_digest string, complete boolean, payload binary, payload_bytes long"
    found = found.select(*columns).mapInArrow(of_batches, schema)
    name = lambda c: F.nullif(F.regexp_extract(c, r"^<urn:capture(?:-copy:[0-9a-f-]{36})?:(.*)>$", 1), F.lit(""))
    return found.select(
        name("record_id").alias("id"), F.col("target_uri").alias("url"), "record_type", name("refers_to").alias("refers_to"),
        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"), "payload", "payload_bytes", "complete",
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back: what each record is, with length and digest of its payload."""
    path = new_work_dir(spark, "page_archives") + "/warc"
    write_archives(read_table(spark, data_dir, "pages"), path)
    found = read_captures(spark, path)
    # A full payload is measured again, not taken from its header.
    digest = F.when(F.col("record_type") == "response", base32_sha1(F.col("payload"))).otherwise(F.col("payload_digest"))
    return found.select(F.col("id").cast("long").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type", F.col("refers_to").cast("long").alias("refers_to"))
