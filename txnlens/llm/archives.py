"""Convert legacy ARC archives to WARC, and read WARC archives back.

An ARC file opens with a version block that says which fields each record's header line has;
the line's last field declares the length of what follows.  Every ARC record becomes a WARC
record with an identifier, a timestamp in ISO form, a type and a payload digest.  Of records
with equal payloads the one with the smallest key is written whole as a ``response``; the
others become ``revisit`` records that refer to it.  Short payloads are always written whole.

Archives are read as whole files of a bounded size; ``archive_count`` says how many to write.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.runtime import new_run_dir, stage

#: Uncompressed bytes meant for one archive; a task holds a few such files at most.
ARCHIVE_BYTES = 32_000_000
#: Payloads below this many bytes are never replaced by a reference.
SMALLEST_REVISIT = 100
#: Fields of a record's header line by ARC version; the last is always the length.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "content_type", "length"),
    b"2": ("url", "ip", "date", "content_type", "status", "checksum", "location", "offset", "filename", "length"),
}
#: Archives are written once and read once or twice, so speed counts for more than size.
COMPRESSION = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
ID_PREFIX = "urn:arc-record:"
ARC_RECORD = "key bigint, url string, ip string, date string, payload binary, payload_digest string, payload_bytes bigint"


def archive_count(payload_bytes: int | None) -> int:
    """Number of archives for so many bytes of payload."""
    return max(1, -(-(payload_bytes or 0) // ARCHIVE_BYTES))


def _open(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def parse_arc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the block of each record, by the file's own version."""
    data, at, fields = _open(content), 0, ARC_FIELDS[b"1"]
    while at < len(data):
        end = data.index(b"\n", at)
        line = data[at:end].split(b" ")
        if line == [b""]:  # the line break that closes a record
            at = end + 1
            continue
        length = int(line[-1])
        block = data[end + 1 : end + 1 + length]
        if len(block) < length:
            raise ValueError(f"ARC record at byte {at} declares {length} bytes, {len(block)} are left")
        if line[0].startswith(b"filedesc:"):
            fields = ARC_FIELDS[block.split(b" ", 1)[0]]
        else:
            if len(line) != len(fields):
                raise ValueError(f"ARC record at byte {at} has {len(line)} header fields, its version has {len(fields)}")
            yield dict(zip(fields, (x.decode("utf-8", "replace") for x in line), strict=True)), block
        at = end + 1 + length


def _http(block: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields in lower case, and the payload, of an HTTP response."""
    head, _, payload = block.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}, payload


def read_arc(spark: SparkSession, path: str, key_header: str) -> DataFrame:
    """Records of the ARC files in ``path``.

    ``key_header`` names the HTTP header with the record's unique whole number.
    """

    def run(batches):
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, block in parse_arc(content.as_py()):
                    http, payload = _http(block)
                    rows.append((int(http[key_header.lower()]), fields["url"], fields["ip"], fields["date"], payload, hashlib.sha256(payload).hexdigest(), len(payload)))
                    if len(rows) == 500:
                        yield _batch(rows, ARC_RECORD)
                        rows = []
                yield _batch(rows, ARC_RECORD)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, ARC_RECORD)


_TYPES = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, types = zip(*(f.split(" ") for f in schema.split(", ")), strict=True)
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, _TYPES[t]) for c, t in zip(columns, types, strict=True)], names=list(names))


def write_warc(records: DataFrame, path: str) -> None:
    """Write ``records`` (as ``read_arc`` returns them) as gzip-compressed WARC files."""
    spark = records.sparkSession
    run_dir = new_run_dir(spark, "archives")
    known = stage(records.select("key", "payload_digest", "payload_bytes"), f"{run_dir}/known")
    large = known.where(F.col("payload_bytes") >= SMALLEST_REVISIT)
    first = stage(large.groupBy("payload_digest").agg(F.min("key").alias("first")), f"{run_dir}/first")
    revisits = stage(large.join(first, "payload_digest").where("key != first").select("key", "first"), f"{run_dir}/revisits")
    archives = archive_count(known.agg(F.sum("payload_bytes")).first()[0])

    http = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n")
    again = F.col("first").isNotNull()
    block = F.when(again, http.cast("binary")).otherwise(F.concat(http.cast("binary"), "payload"))
    stamp = F.date_format(F.try_to_timestamp("date", F.lit("yyyyMMddHHmmss")), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    uri = lambda key: F.concat(F.lit(f"<{ID_PREFIX}"), key.cast("string"), F.lit(">"))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(again, F.lit("revisit")).otherwise(F.lit("response"))),
        field("WARC-Record-ID", uri(F.col("key"))),
        field("WARC-Date", F.coalesce(stamp, F.lit("1970-01-01T00:00:00Z"))),
        field("WARC-Target-URI", F.col("url")),
        field("WARC-IP-Address", F.col("ip")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        F.when(again, F.concat(field("WARC-Refers-To", uri(F.col("first"))), field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(F.lit("")),
        field("Payload-Length", F.col("payload_bytes").cast("string")),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", (F.octet_length(http) + F.when(again, 0).otherwise(F.col("payload_bytes"))).cast("string")),
        F.lit("\r\n"),
    )
    whole = F.concat(head.cast("binary"), block).cast("string")  # a cast of bytes keeps them as they are
    dealt = records.repartition(archives, "key")  # the join keeps this partitioning, so payloads move once
    rows = dealt.join(revisits, "key", "left").select(whole.alias("value"))
    rows.write.option("lineSep", "\r\n\r\n").options(**COMPRESSION).text(path)


def parse_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the block of each record."""
    data, at = _open(content), 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:end].decode("utf-8", "replace").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        start = end + 4
        at = start + int(fields["content-length"])
        yield fields, data[start:at]
        at += 4


WARC_RECORD = "key bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, payload binary"


def read_warc(spark: SparkSession, path: str, *, payloads: bool = True) -> DataFrame:
    """Records of the WARC files in ``path``; the payload of a revisit is null.

    A response's payload is checked against its digest.  ``payloads`` says whether to return them.
    """

    def run(batches):
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, block in parse_warc(content.as_py()):
                    payload = _http(block)[1] if fields["warc-type"] == "response" else None
                    digest = fields["warc-payload-digest"].removeprefix("sha256:")
                    if payload is not None and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"payload of {fields['warc-record-id']} does not match its digest")
                    keys = [int(x.strip("<>").removeprefix(ID_PREFIX)) if x else None for x in (fields["warc-record-id"], fields.get("warc-refers-to"))]
                    rows.append((keys[0], fields["warc-target-uri"], fields["warc-type"], keys[1], digest, int(fields["payload-length"]), payload if payloads else None))
                    if len(rows) == 500:
                        yield _batch(rows, WARC_RECORD)
                        rows = []
                yield _batch(rows, WARC_RECORD)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, WARC_RECORD)


def convert(spark: SparkSession, arc_path: str, warc_path: str, key_header: str) -> DataFrame:
    """Convert the ARC files in ``arc_path`` and return the headers of the WARC records written."""
    write_warc(read_arc(spark, arc_path, key_header), warc_path)
    return read_warc(spark, warc_path, payloads=False).drop("payload")
