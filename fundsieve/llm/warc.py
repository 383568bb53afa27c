"""Read and write WARC 1.1 archives (ISO 28500).

The record schema is record_id, record_type, target_uri, date (UTC), ip_address, content_type, http_head and payload.
Null header fields are omitted, and a null HTTP head or payload is treated as empty. Payloads are never truncated.
Rows are not deduplicated, extra columns are ignored, and an empty DataFrame produces an empty directory.
"""

import hashlib
from base64 import b32decode, b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsieve.llm.archive_files import (
    Record,
    RecordStream,
    read_archives,
    split_http,
    write_archives,
)
from fundsieve.llm.frames import restore_input_columns, nest_input_columns, store
from fundsieve.operators.joins import skew_aware_join

_RECORD_FIELDS = (
    "record_id",
    "record_type",
    "target_uri",
    "date",
    "ip_address",
    "content_type",
    "http_head",
    "payload",
)
_COLUMNS = (
    "record_id string, record_type string, target_uri string, date timestamp_ntz, ip_address string, "
    "content_type string, http_head binary, payload binary, payload_digest string, refers_to string"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_WARCINFO_PAYLOAD = b"software: fundsieve\r\nformat: WARC File Format 1.1\r\n"
_LINE_BREAK_ESCAPES = str.maketrans({"\r": "%0D", "\n": "%0A"})


def mark_revisits(
    records: DataFrame, min_bytes: int = 1000, precedence: Column | None = None
) -> DataFrame:
    """Add `original`: the (record_id, target_uri, date) of the response whose payload this one duplicates, if any.

    Among responses with identical payloads of at least `min_bytes`, the original is the one with the lowest
    `precedence` (by default, the earliest date). Ties are broken by the lowest record ID.
    """
    is_eligible = (F.col("record_type") == "response") & (
        F.length("payload") >= min_bytes
    )
    hashed_df = nest_input_columns(
        records,
        digest=F.when(is_eligible, F.unhex(F.sha2("payload", 256))).otherwise(
            F.col("record_id").cast("binary")
        ),
        is_eligible=is_eligible,
        precedence=F.col("date") if precedence is None else precedence,
        capture=F.struct("record_id", "target_uri", "date"),
    )
    originals = hashed_df.filter("is_eligible").groupBy("digest")
    originals = originals.agg(
        F.expr("min(struct(precedence, capture)).capture AS first"),
        F.count("*").alias("copies"),
    )
    duplicate_digests = store(
        originals.filter("copies > 1").drop("copies"), "repeated-payloads"
    )
    original = F.expr("if(first.record_id != capture.record_id, first, NULL)")
    return restore_input_columns(
        skew_aware_join(hashed_df, duplicate_digests, ["digest"], "left").withColumn(
            "original", original
        ),
        "original",
    )


def write_warc(
    records: DataFrame, output_dir: str, *, gzip_level: int = 1
) -> DataFrame:
    """Write records to a new or empty `output_dir` and return (path, records, bytes) for each file.

    Each file starts with a warcinfo record, and digests are computed on write. A record with an `original` is written
    as a revisit, which includes the HTTP head and the payload digest but omits the payload.
    """
    has_original = (
        dict(records.dtypes).get("original", "").startswith("struct<record_id:")
    )
    return write_archives(
        records.select(*_RECORD_FIELDS, *["original"] * has_original),
        output_dir,
        ".warc.gz",
        _render,
        gzip_level,
    )


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read records from the *.warc and *.warc.gz files under `input_dir`.

    The result also includes `file`, `payload_digest` (hex SHA-1), `refers_to` and `error`. `error` is set when a
    record cannot be parsed or fails length or block digest validation. Such records have no payload.
    """
    return read_archives(spark, input_dir, "*.{warc,warc.gz}", parse_warc, _COLUMNS)


def parse_warc(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of a WARC stream. After corrupt data, parsing resumes at the next version line."""
    reader, is_resyncing = RecordStream(stream), False
    while line := reader.line():
        if line.startswith(b"WARC/"):
            record = _parse_record(reader)
            is_resyncing = record["error"] is not None
            yield record
        elif line.strip() and not is_resyncing:
            is_resyncing = True
            yield {"error": "unreadable header"}


def _render(name: str, records: Iterator[Record]) -> Iterator[bytes]:
    first_record = next(records)
    warcinfo = {
        "record_id": uuid5(NAMESPACE_URL, f"{name} {first_record['record_id']}").urn,
        "record_type": "warcinfo",
        "date": first_record["date"],
        "file_name": name,
        "content_type": "application/warc-fields",
        "payload": _WARCINFO_PAYLOAD,
    }
    return map(_serialize_record, chain([warcinfo, first_record], records))


def _serialize_record(record: Record) -> bytes:
    http_head = record.get("http_head") or b""
    payload = record["payload"] or b""
    original = record.get("original") or {}
    block = http_head if original else http_head + payload
    fields = {
        "WARC-Type": "revisit" if original else record["record_type"],
        "WARC-Record-ID": record["record_id"] and f"<{record['record_id']}>",
        "WARC-Date": _format_warc_date(record["date"]),
        "WARC-Filename": record.get("file_name"),
        "WARC-Target-URI": record.get("target_uri"),
        "WARC-IP-Address": record.get("ip_address"),
        "WARC-Profile": original and _REVISIT_PROFILE,
        "WARC-Refers-To": original and f"<{original['record_id']}>",
        "WARC-Refers-To-Target-URI": original.get("target_uri"),
        "WARC-Refers-To-Date": _format_warc_date(original.get("date")),
        "WARC-Payload-Digest": record["record_type"] != "warcinfo"
        and _format_sha1_digest(payload),
        "WARC-Block-Digest": _format_sha1_digest(block),
        "Content-Type": record["content_type"],
        "Content-Length": str(len(block)),
    }
    header = "".join(
        f"{name}: {value.translate(_LINE_BREAK_ESCAPES)}\r\n"
        for name, value in fields.items()
        if value
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _parse_record(reader: RecordStream) -> Record:
    fields = _read_fields(reader)
    try:
        length = int(fields["content-length"])
        date = (
            datetime.fromisoformat(fields["warc-date"])
            if "warc-date" in fields
            else None
        )
        block_digest, payload_digest = (
            _sha1_hex(fields.get(f"warc-{kind}-digest", ""))
            for kind in ("block", "payload")
        )
    except (KeyError, ValueError):
        return {"error": "unreadable header"}
    block = reader.block(max(length, 0))
    next_line = reader.line()
    error = None
    if len(block) != length or (
        next_line.strip() and not next_line.startswith(b"WARC/")
    ):
        error = "shorter than declared" if len(block) < length else "wrong length"
    elif block_digest and block_digest != hashlib.sha1(block).hexdigest():
        error = "wrong block digest"
    reader.put_back(block + next_line if error else next_line)
    block = b"" if error else block
    is_http = fields.get("content-type", "").startswith("application/http")
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>") or None,
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "date": (
            date.astimezone(UTC).replace(tzinfo=None) if date and date.tzinfo else date
        ),
        "ip_address": fields.get("warc-ip-address"),
        "content_type": fields.get("content-type"),
        **(split_http(block) if is_http else {"http_head": b"", "payload": block}),
        "payload_digest": payload_digest,
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "error": error,
    }


def _read_fields(reader: RecordStream) -> dict[str, str]:
    """Read header fields up to the blank line, keyed by lowercase name. Indented lines continue the previous field."""
    fields, name = {}, ""
    while line := reader.line().decode(errors="replace").rstrip():
        if line[0] in " \t" and name:
            fields[name] += f" {line.lstrip()}"
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.lstrip()
    return fields


def _format_warc_date(timestamp: datetime | None) -> str | None:
    return timestamp and f"{timestamp.replace(tzinfo=None).isoformat()}Z"


def _format_sha1_digest(data: bytes) -> str:
    return f"sha1:{b32encode(hashlib.sha1(data).digest()).decode()}"


def _sha1_hex(digest_field: str) -> str | None:
    """Normalize a Base32 or hex SHA-1 digest field to hex. Return None for other algorithms."""
    algorithm, _, digest = digest_field.partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        digest.lower() if len(digest) == 40 else b32decode(digest, casefold=True).hex()
    )
