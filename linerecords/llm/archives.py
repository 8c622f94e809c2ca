"""Convert legacy ARC web archives to WARC, and read WARC archives.

An ARC file opens with a version block that names the fields of its record
lines; each record line ends with the length of the block after it. WARC
needs more than ARC holds, so record identifiers, timestamps, types and
digests are synthesised. Records whose payloads repeat become revisits of
one response.

Files are gzip streams written by Spark's own writer, so a repeated task
leaves no half-written archive.
"""

from __future__ import annotations

import hashlib
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize

END = b"\r\n\r\n"
# Smaller payloads are cheaper to repeat than to refer to.
MIN_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def inflate(content: bytes) -> bytes:
    """A gzip file's content, whole or compressed record by record; other bytes as they are."""
    parts = []
    while content[:2] == b"\x1f\x8b":
        stream = zlib.decompressobj(31)
        parts.append(stream.decompress(content) + stream.flush())
        content = stream.unused_data
    return b"".join(parts) or content


def arc_records(content: bytes):
    """(offset, fields, block) per record of an ARC file, the version block left out.

    Fields are keyed by the names the version block gives, so version 1 (five
    fields) and version 2 (ten) need no code of their own. A URL may hold
    blanks; the other fields may not.
    """
    at, names = 0, []
    while at < len(content):
        if content[at:at + 1] == b"\n":
            at += 1
            continue
        end = content.index(b"\n", at)
        values = content[at:end].decode("utf-8", "replace").split(" ")
        size = int(values[-1])
        block = content[end + 1:end + 1 + size]
        if len(block) < size:
            raise ValueError(f"ARC record at byte {at} declares {size} bytes; {len(block)} follow")
        if values[0].startswith("filedesc://"):
            names = block.split(b"\n")[1].decode().split(" ")
        else:
            url = " ".join(values[:len(values) - len(names) + 1])
            yield at, dict(zip(names, [url, *values[len(values) - len(names) + 1:]])), block
        at = end + 1 + size


def http_parts(block: bytes) -> tuple[bytes, bytes, dict[str, str]]:
    """Head with its blank line, payload and header fields of an HTTP response;
    any other block is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block, {}
    end = block.find(END)
    head = block if end < 0 else block[:end + 4]
    lines = head.decode("latin-1").split("\r\n")[1:]
    return head, block[len(head):], {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines) if v}


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
            .select("path", "content"))


def read_arc(spark: SparkSession, folder: str, key_header: str) -> DataFrame:
    """One row per ARC record: record (its file and place), key, uri, ip, date,
    head, payload. `key` is the number in the HTTP header `key_header`, null
    if there is none."""

    def run(batches):
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                name, rows = path.as_py().rsplit("/", 1)[-1], []
                for at, fields, block in arc_records(inflate(content.as_py())):
                    head, payload, http = http_parts(block)
                    key = http.get(key_header.lower(), "")
                    rows.append({"record": f"{name}:{at}", "key": int(key) if key.lstrip("-").isdigit() else None,
                                 "uri": fields["URL"], "ip": fields["IP-address"], "date": fields["Archive-date"],
                                 "head": head, "payload": payload})
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist(rows, schema=ARC_ARROW)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=ARC_ARROW)

    return _files(spark, folder).mapInArrow(
        run, "record string, key long, uri string, ip string, date string, head binary, payload binary")


ARC_ARROW = pa.schema([("record", pa.string()), ("key", pa.int64()), ("uri", pa.string()), ("ip", pa.string()),
                       ("date", pa.string()), ("head", pa.binary()), ("payload", pa.binary())])


def convert_arc(spark: SparkSession, arc_folder: str, warc_folder: str, key_header: str = "X-Record-Key",
                min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write every record of the ARC files in `arc_folder` as a WARC record.

    Of records with equal payloads of at least `min_revisit_bytes`, the one
    with the largest key is the response and the others revisit it (null keys
    come last; of equal keys, the later place in the archives wins).
    """
    records = read_arc(spark, arc_folder, key_header)
    # Which record revisits which is settled on digests alone, without payloads.
    digests = records.select("record", "key", F.sha2("payload", 256).alias("same"),
                             F.length("payload").alias("size"))
    best = F.max(F.struct(F.col("key").isNotNull(), "key", "record"))
    large = materialize(digests.filter(F.col("size") >= min_revisit_bytes).drop("size"))
    target = materialize(large.groupBy("same").agg(best.alias("to"), F.count(F.lit(1)).alias("n"))
                         .filter("n > 1").select("same", F.col("to.key").alias("to_key"),
                                                 F.col("to.record").alias("to_record")))
    revisits = large.join(target, "same").filter("record != to_record").select("record", "to_key", "to_record")
    (_warc_rows(records.join(revisits, "record", "left")).write
     .option("lineSep", END.decode()).option("compression", "gzip").text(warc_folder))


def _urn(record: Column) -> Column:
    """A stable identifier from a record's file and place."""
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(
        F.md5(record), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _warc_rows(records: DataFrame) -> DataFrame:
    """One string per WARC record: header, blank line, block."""
    http = F.length("head") > 0
    revisit = F.col("to_record").isNotNull()
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    fields = {
        "WARC-Type": F.when(revisit, "revisit").when(http, "response").otherwise("resource"),
        "WARC-Record-ID": _urn(F.col("record")),
        "WARC-Date": F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z"),
        "WARC-Target-URI": F.col("uri"),
        "WARC-IP-Address": F.col("ip"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1("payload")),
        "WARC-Block-Digest": F.concat(F.lit("sha1:"), F.sha1(block)),
        "WARC-Profile": F.when(revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(revisit, _urn(F.col("to_record"))),
        "X-Record-Key": F.col("key").cast("string"),
        "X-Refers-To-Key": F.when(revisit, F.col("to_key").cast("string")),
        "X-Payload-Length": F.length("payload").cast("string"),
        "Content-Type": F.when(http, "application/http;msgtype=response").otherwise("application/octet-stream"),
        "Content-Length": F.length(block).cast("string"),
    }
    # A field without a value is left out.
    lines = [F.concat(F.lit(f"\r\n{name}: "), value) for name, value in fields.items()]
    header = F.concat(F.lit("WARC/1.1"), F.concat_ws("", *lines), F.lit(END.decode()))
    return records.select(F.concat(header, block.cast("string")).alias("value"))


def warc_records(content: bytes):
    """(fields, block) per record of a WARC file, by declared lengths."""
    at = 0
    while at < len(content):
        end = content.index(END, at)
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        at = end + len(END) + int(fields["Content-Length"])
        yield fields, content[end + len(END):at]
        at += len(END)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """One row per WARC record: key, uri, record_type, payload_bytes,
    payload_digest, refers_to (the key of the response a revisit stands for).
    Digests of payloads that the archive holds are computed anew and must
    agree with the header."""

    def row(fields: dict[str, str], block: bytes) -> dict:
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        size = int(fields["X-Payload-Length"])
        if fields["WARC-Type"] != "revisit":
            payload = http_parts(block)[1]
            if hashlib.sha1(payload).hexdigest() != digest or len(payload) != size:
                raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")
        keys = [int(fields[k]) if k in fields else None for k in ("X-Record-Key", "X-Refers-To-Key")]
        return {"key": keys[0], "uri": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
                "payload_bytes": size, "payload_digest": digest, "refers_to": keys[1]}

    def run(batches):
        for batch in batches:
            for content in batch.column(1):
                rows = [row(*record) for record in warc_records(inflate(content.as_py()))]
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                    ("key", pa.int64()), ("uri", pa.string()), ("record_type", pa.string()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())]))

    return _files(spark, folder).mapInArrow(run, "key long, uri string, record_type string, "
                                            "payload_bytes long, payload_digest string, refers_to long")
