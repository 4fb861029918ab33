"""Conversion of legacy ARC web archives to WARC, and reading of WARC files.

An ARC record is one header line, whose fields depend on the version that the
file's first record declares, and as many bytes as the line says. Each becomes
a WARC record with an identifier, time, type and digests made from it. Of
captures with equal payloads, the latest keeps it; the others refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.raw_files import read_files, write_bytes
from storelens.operators.joins import MAX_BROADCAST_KEYS
from storelens.session import ensure_checkpoint_dir

FILE_BYTES = 64 << 20  # of a WARC file before compression; one larger record has a file of its own
RECORD_END = "\r\n\r\n"
BATCH_BYTES = 8 << 20

# Names of the header line's fields in each version of the format.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "type", "length"),
    "2": ("url", "ip", "date", "type", "result", "checksum", "location", "offset", "file", "length"),
}


class ArcRecord(NamedTuple):
    """One capture of an ARC file: its header's fields and the bytes that follow."""

    fields: dict[str, str]
    block: bytes


def opened(content: bytes) -> BinaryIO:
    """The file as a stream, unpacked as it is read if it is compressed, as a whole or record by record."""
    if content[:2] != b"\x1f\x8b":
        return io.BytesIO(content)
    return io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)), 1 << 16)


def block_of(file: BinaryIO, length: int, line: bytes) -> bytes:
    """The next ``length`` bytes, which belong to the record that ``line`` begins."""
    block = file.read(length)
    if len(block) < length:
        raise ValueError(f"record is cut short: {line[:80]!r}")
    return block


def arc_records(file: BinaryIO) -> Iterator[ArcRecord]:
    """Records of an ARC file, without the one that describes the file.

    Raises ``ValueError`` for a header line that doesn't fit the declared
    version, or a record that is cut short.
    """
    version = "1"
    while line := file.readline():
        if not line.strip():  # line feeds separate records
            continue
        values = line.decode("utf-8", "surrogateescape").rstrip("\r\n").split(" ")
        about_file = values[0].startswith("filedesc://")
        names = ARC_FIELDS["1" if about_file and len(values) == 5 else "2" if about_file else version]
        if not line.endswith(b"\n") or len(values) != len(names) or not values[-1].isdigit():
            raise ValueError(f"not an ARC header of version {version}: {line[:80]!r}")
        fields = dict(zip(names, values, strict=True))
        block = block_of(file, int(fields["length"]), line)
        if about_file:
            version = block.split(b" ", 1)[0].decode()
            if version not in ARC_FIELDS:
                raise ValueError(f"unknown ARC version {version!r}")
        else:
            yield ArcRecord(fields, block)


def split_response(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header (with its empty line) and payload; all is payload without an HTTP header."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, gap, payload = block.partition(b"\r\n\r\n")
    return head + gap, payload


def digest(data: bytes) -> str:
    """SHA-1 in base 32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


CAPTURE = ("record_id string, url string, ip string, captured string, content_type string, "
           "header binary, payload binary, payload_digest string, payload_bytes long")


def read_arc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row for each capture in the ARC files below ``path``.

    ``record_id`` is a UUID made from the capture's URL, date and content, the
    same at every run; ``captured`` is the time in WARC's form. Without
    ``payloads``, ``header`` and ``payload`` are null.
    """

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for fields, block in arc_records(opened(content.as_py())):
                    header, payload = split_response(block)
                    name = f"{fields['url']} {fields['date']} {digest(block)}"
                    when = datetime.strptime(fields["date"].ljust(14, "0")[:14], "%Y%m%d%H%M%S")
                    rows.append((
                        f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}", fields["url"], fields["ip"],
                        when.replace(tzinfo=timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"), fields["type"],
                        header if payloads else None, payload if payloads else None, digest(payload), len(payload)))
                    size += len(block)
                    if size > BATCH_BYTES:
                        yield _batch(rows, schema)
                        rows, size = [], 0
                yield _batch(rows, schema)

    schema = _arrow(CAPTURE)
    return read_files(spark, path).select("content").mapInArrow(parsed, CAPTURE)


def _arrow(columns: str) -> pa.Schema:
    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split(" ") for c in columns.split(", "))])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def warc_record(kind: str, record_id: str, captured: str, fields: dict[str, str | None], block: bytes) -> bytes:
    """A WARC record without the two line ends after it."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {captured}",
             *(f"{name}: {value}" for name, value in fields.items() if value), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode("utf-8", "surrogateescape") + b"\r\n\r\n" + block


def convert_arc(spark: SparkSession, source: str, target: str, file_bytes: int = FILE_BYTES) -> None:
    """Write the captures of the ARC files below ``source`` as WARC files below ``target``.

    Every file begins with a ``warcinfo`` record and ends before ``file_bytes``
    (before compression), or with the first record. Repeated captures are all
    written; one without a URL has no target. Of captures with equal
    payloads the latest (by time, then record id) is a ``response``; the others
    are ``revisit`` records, which hold the HTTP header alone and refer to it.
    """
    ensure_checkpoint_dir(spark)
    order = F.struct("captured", "record_id")
    kept = (read_arc(spark, source, payloads=False).groupBy(F.col("payload_digest").alias("_digest"))
            .agg(F.max(order).alias("kept"), F.count("*").alias("_copies")).where("_copies > 1")
            .drop("_copies").checkpoint())
    if kept.count() <= MAX_BROADCAST_KEYS // 10:
        kept = F.broadcast(kept)
    captures = read_arc(spark, source).join(kept, F.col("payload_digest") == F.col("_digest"), "left")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: list[bytes] = []
        size = 0

        def one_file() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([RECORD_END.encode().join(made)], pa.binary())], ["records"])

        for batch in batches:
            for row in batch.to_pylist():
                other = row["kept"] if row["kept"] and row["kept"]["record_id"] != row["record_id"] else None
                header = row["header"]
                block = header if other else header + row["payload"]
                fields = {
                    "WARC-Target-URI": row["url"], "WARC-IP-Address": row["ip"],
                    "WARC-Payload-Digest": f"sha1:{row['payload_digest']}", "WARC-Block-Digest": f"sha1:{digest(block)}",
                    "Content-Type": "application/http; msgtype=response" if header else row["content_type"]}
                if other:
                    fields |= {"WARC-Refers-To": f"<{other['record_id']}>", "WARC-Refers-To-Date": other["captured"],
                               "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
                kind = "revisit" if other else "response" if header else "resource"
                record = warc_record(kind, row["record_id"], row["captured"], fields, block)
                if made and size + len(record) > file_bytes:
                    yield one_file()
                    made, size = [], 0
                if not made:
                    made.append(warc_record(
                        "warcinfo", f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, row['record_id'])}", row["captured"],
                        {"Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
                made.append(record)
                size += len(record)
        if made:
            yield one_file()

    write_bytes(captures.drop("_digest", "payload_bytes").mapInArrow(records, "records binary"), F.col("records"),
                target, RECORD_END, compressed=True, max_records=1)


def warc_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of a WARC file."""
    while version := file.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:80]!r}")
        lines = iter(file.readline, b"\r\n")
        pairs = (line.decode("utf-8", "surrogateescape").partition(":") for line in lines)
        fields = {name.lower(): value.strip() for name, _, value in pairs}
        yield fields, block_of(file, int(fields["content-length"]), version)
        file.read(len(RECORD_END))


WARC = ("record_id string, record_type string, url string, captured string, refers_to string, "
        "payload_digest string, payload_bytes long, header string, payload binary")


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row for each capture in the WARC files below ``path``.

    ``payload_digest`` and ``payload_bytes`` describe the whole payload, also
    for a revisit, whose ``payload`` is null: its HTTP header gives the length.
    The digest of a stored payload is computed anew and must match the
    record's. ``url`` is null where a record has no target. Without ``payloads``, every ``payload`` is null.
    """

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for fields, block in warc_records(opened(content.as_py())):
                    kind = fields["warc-type"]
                    if kind not in ("response", "resource", "revisit"):
                        continue
                    header, payload = split_response(block)
                    told = fields["warc-payload-digest"].removeprefix("sha1:")
                    length = len(payload)
                    if kind == "revisit":
                        given = re.search(rb"(?i)\r\ncontent-length: *(\d+)", header)
                        length = int(given[1]) if given else None
                    elif digest(payload) != told:
                        raise ValueError(f"payload of {fields['warc-record-id']} differs from its digest")
                    rows.append((fields["warc-record-id"].strip("<>"), kind, fields.get("warc-target-uri"),
                                 fields["warc-date"], fields.get("warc-refers-to", "").strip("<>") or None, told,
                                 length, header.decode("latin-1"), payload if payloads and kind != "revisit" else None))
                    size += len(block)
                    if size > BATCH_BYTES:
                        yield _batch(rows, schema)
                        rows, size = [], 0
                yield _batch(rows, schema)

    schema = _arrow(WARC)
    return read_files(spark, path).select("content").mapInArrow(parsed, WARC)
