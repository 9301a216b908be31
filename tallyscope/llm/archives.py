"""Conversion of legacy ARC web archives to WARC.

An ARC file opens with a version block that names the fields of its record
lines; each record is such a line, followed by as many bytes as it declares.
The converter gives each record what WARC asks for and ARC lacks: an identifier
made from its place, a timestamp in ISO form, a record type and a digest of the
payload.  Payloads that repeat are stored once and referred to afterwards.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyscope.llm.tables import saved

#: Fields of a record line where a version block names none.
ARC_FIELDS = {
    1: ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    2: ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset", "Filename", "Archive-length"],
}
RECORD_END = "\r\n\r\n"
_NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the standard's own for names that are URLs
_BATCH_BYTES = 8 << 20

_RECORD = {
    "record_id": pa.string(), "url": pa.string(), "ip": pa.string(), "date": pa.string(), "media_type": pa.string(), "record_type": pa.string(),
    "http_header": pa.binary(), "payload": pa.binary(), "payload_digest": pa.string(),
}


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, fields and body of each record of an ARC file, compressed or not.

    The version block itself is read, not returned.  An address may hold spaces,
    so fields are counted from the end of the line.  A line that does not
    fit its version, or a body that ends early, raises ValueError.
    """
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at, fields = 0, ARC_FIELDS[1]
    while at < len(content):
        if content[at : at + 1] in (b"\n", b"\r"):
            at += 1
            continue
        end = content.find(b"\n", at)
        line = content[at : end if end >= 0 else len(content)].decode("utf-8", "replace").rstrip("\r")
        heading = line.startswith("filedesc://")
        values = line.rsplit(" ") if heading else line.rsplit(" ", len(fields) - 1)
        if end < 0 or not values[-1].isdigit() or not heading and len(values) != len(fields):
            raise ValueError(f"no record line at byte {at}: {line[:200]!r}")
        body = content[end + 1 : end + 1 + int(values[-1])]
        if len(body) < int(values[-1]):
            raise ValueError(f"the record at byte {at} declares {values[-1]} bytes, {len(body)} follow")
        if heading:
            version, _, names = body.decode("utf-8", "replace").partition("\n")
            fields = names.split("\n")[0].split() or ARC_FIELDS[int(version.split()[0])]
        else:
            yield at, dict(zip(fields, values, strict=True)), body
        at = end + 1 + len(body)


def converted(archive: str, content: bytes) -> Iterator[dict]:
    """The records of one ARC file with the properties that WARC asks for."""
    for offset, fields, body in arc_records(content):
        http, cut, payload = body.partition(b"\r\n\r\n")
        if not body.startswith(b"HTTP/") or not cut:
            http, payload = None, body
        date = (fields["Archive-date"] + "00000101000000"[len(fields["Archive-date"]) :])[:14]
        yield {
            "record_id": f"urn:uuid:{uuid.uuid5(_NAMESPACE, f'{archive}#{offset}')}",
            "url": fields["URL"],
            "ip": fields["IP-address"],
            "date": f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:]}Z",
            "media_type": fields["Content-type"],
            "record_type": "resource" if http is None else "response",
            "http_header": http,
            "payload": payload,
            "payload_digest": hashlib.sha256(payload).hexdigest(),
        }


def _as_batches(records: Iterator[dict], schema: dict[str, pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Records as Arrow batches of bounded size."""
    rows, size = [], 0
    for record in records:
        rows.append(record)
        size += sum(len(v) for v in record.values() if isinstance(v, bytes)) + 500
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, pa.schema(schema))
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, pa.schema(schema))


def read_arc(archives: DataFrame) -> DataFrame:
    """The records of ARC files, one row each, ready for `write_warc`.

    ``archives`` has ``path`` and ``content``, as from Spark's ``binaryFile``
    source.  An empty file gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                yield from _as_batches(converted(path.as_py(), content.as_py() or b""), _RECORD)

    schema = "record_id string, url string, ip string, date string, media_type string, record_type string, http_header binary, payload binary, payload_digest string"
    return archives.select("path", "content").mapInArrow(run, schema)


def with_revisits(records: DataFrame, order: str, least_bytes: int = 100) -> DataFrame:
    """Marks payloads that repeat: adds ``refers_to``, the identifier of the record that keeps the payload.

    Of the responses with equal payloads of at least ``least_bytes``, the one
    with the smallest value of the SQL expression ``order`` keeps it (then the smallest identifier);
    the others become revisits.
    """
    place = F.struct(F.expr(order).alias("place"), F.col("record_id").alias("keeper"))
    large = (F.octet_length("payload") >= least_bytes) & (F.col("record_type") == "response")
    repeated = (
        records.where(large).select("payload_digest", place.alias("first"))
        .groupBy("payload_digest").agg(F.min("first").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1").select("payload_digest", "first.keeper")
    )
    found = records.join(saved(repeated, "repeated-payloads"), "payload_digest", "left")
    again = large & (F.col("keeper") != F.col("record_id"))
    return found.select(
        *[F.when(again, "revisit").otherwise(F.col(c)).alias(c) if c == "record_type" else c for c in records.columns],
        F.when(again, F.col("keeper")).alias("refers_to"),
    )


def write_warc(records: DataFrame, path: str, most_records: int = 20_000) -> None:
    """Write records as compressed WARC files of at most ``most_records`` each into a new folder."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit("\r\n"))
    identifier = lambda column: F.concat(F.lit("<"), column, F.lit(">"))
    http = F.col("http_header").isNotNull()
    kept = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    block = F.when(http, F.concat("http_header", F.lit(RECORD_END.encode()), kept)).otherwise(kept)
    header = F.concat_ws(
        "",
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", identifier(F.col("record_id"))),
        line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        line("X-Payload-Length", F.octet_length("payload").cast("string")),
        line("WARC-Refers-To", identifier(F.col("refers_to"))),
        F.when(F.col("record_type") == "revisit", F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n")),
        line("Content-Type", F.when(http, F.lit("application/http; msgtype=response")).otherwise(F.col("media_type"))),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    record = F.concat(F.encode(header, "UTF-8"), block).cast("string")  # the cast keeps bytes as they are
    records.select(record).write.option("lineSep", RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", most_records).text(path)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of a compressed WARC file."""
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as file:
        while line := file.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"no WARC record begins with {line[:80]!r}")
            fields = {}
            while (line := file.readline().rstrip(b"\r\n")):
                name, _, value = line.decode("utf-8", "replace").partition(":")
                fields[name] = value.strip()
            yield fields, file.read(int(fields["Content-Length"]))


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of the WARC files in a folder.

    Returns ``record_id``, ``url``, ``date``, ``record_type``, ``refers_to``,
    ``http_header``, ``payload`` (null for revisits, or for all without
    ``payloads``), ``payload_bytes`` and ``payload_digest``.  The last two are
    taken from the payload where the record has it, else from its header.
    """
    schema = {name: pa.string() for name in ("record_id", "url", "date", "record_type", "refers_to")}
    schema |= {"http_header": pa.string(), "payload": pa.binary(), "payload_bytes": pa.int64(), "payload_digest": pa.string()}

    def described(content: bytes) -> Iterator[dict]:
        for fields, block in warc_records(content):
            http, payload = (block.split(b"\r\n\r\n", 1) if "application/http" in fields["Content-Type"] else (None, block))
            found = {
                "record_id": fields["WARC-Record-ID"].strip("<>"), "url": fields.get("WARC-Target-URI"), "date": fields["WARC-Date"], "record_type": fields["WARC-Type"],
                "refers_to": fields["WARC-Refers-To"].strip("<>") if "WARC-Refers-To" in fields else None,
                "http_header": None if http is None else http.decode("utf-8", "replace"), "payload": None,
                "payload_bytes": int(fields["X-Payload-Length"]), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            }
            if found["record_type"] != "revisit":
                found |= {"payload": payload if payloads else None, "payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest()}
            yield found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                yield from _as_batches(described(content.as_py()), schema)

    kinds = "record_id string, url string, date string, record_type string, refers_to string, http_header string, payload binary, payload_bytes bigint, payload_digest string"
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content").mapInArrow(run, kinds)
