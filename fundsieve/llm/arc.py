"""Convert legacy ARC web archives (versions 1 and 2) to WARC.

Corrupt data does not affect neighboring records. Consecutive unparseable lines produce a single `error` row, and
parsing resumes at the next header line. A record with an incorrect length is handled the same way, and any records
within its declared length are still parsed. Empty payloads and duplicate records are kept. A folder with no archives
produces an empty result.
"""

import re
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO
from uuid import NAMESPACE_URL

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsieve.llm.archive_files import Record, RecordStream, read_archives, split_http
from fundsieve.llm.warc import mark_revisits, write_warc

# Header line fields. Version 2 adds five fields between the content type and the length.
_COMMON_FIELDS = r"(?P<url>[A-Za-z][\w+.-]*:.*?) (?P<ip_address>\S+) (?P<date>\d{8,17}) (?P<content_type>.*?)"
_LENGTH = r"(?P<length>\d{1,18})"
_HEADER_LINES = {
    1: re.compile(rf"{_COMMON_FIELDS} {_LENGTH}"),
    2: re.compile(
        rf"{_COMMON_FIELDS} (?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) \S+ \S+ {_LENGTH}"
    ),
}
_FILE_HEADER = "filedesc:"
_COLUMNS = (
    "offset long, version int, url string, ip_address string, date timestamp_ntz, content_type string, status string, "
    "checksum string, location string, http_head binary, payload binary"
)


def read_arc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the *.arc and *.arc.gz files under `folder`. Dates are in UTC and offsets are in uncompressed bytes."""
    return read_archives(spark, folder, "*.{arc,arc.gz}", parse_arc, _COLUMNS)


def parse_arc(stream: BinaryIO) -> Iterator[Record]:
    """Yield an ARC file's records. Each version block, including in concatenated files, sets the header format."""
    reader = RecordStream(stream)
    version = 1
    offset = 0
    is_resyncing = False
    while line := reader.line():
        start, offset = offset, offset + len(line)
        header = _parse_header(line, version)
        if header is None:
            if line.strip() and not is_resyncing:
                is_resyncing = True
                yield {"offset": start, "error": "unreadable header line"}
            continue
        length = int(header.pop("length"))
        block = reader.block(length)
        next_line = reader.line()
        if header["url"].startswith(_FILE_HEADER):
            version = 2 if block.startswith(b"2 ") else 1
            header["content_type"] = "text/plain"
        is_resyncing = len(block) < length or (
            bool(next_line.strip()) and _parse_header(next_line, version) is None
        )
        record = {"offset": start, "version": version, **header}
        if is_resyncing:
            reader.put_back(block + next_line)
            yield record | {
                "error": (
                    "shorter than declared" if len(block) < length else "wrong length"
                )
            }
        else:
            reader.put_back(next_line)
            offset += length
            yield record | split_http(block) | {"error": None}


def to_warc_records(arc_df: DataFrame) -> DataFrame:
    """Convert valid ARC records to WARC records for `write_warc`.

    Record IDs are name-based UUIDs derived from the file name, offset and content, so they are stable across reruns.
    File headers map to `warcinfo`, HTTP and DNS responses to `response`, and everything else to `resource`.
    """
    is_http = F.length("http_head") > 0
    url = F.col("url")
    is_file_header = url.startswith(_FILE_HEADER)
    has_ip_address = ~is_file_header & ~F.col("ip_address").isin("-", "0", "0.0.0.0")
    record_type = F.when(is_file_header, "warcinfo").when(
        is_http | url.startswith("dns:"), "response"
    )
    uuid_name = F.concat_ws(
        " ",
        F.substring_index("file", "/", -1),
        "offset",
        "date",
        "url",
        F.crc32("payload"),
    )
    return arc_df.filter("error IS NULL").select(
        _uuid5_urn(uuid_name).alias("record_id"),
        record_type.otherwise("resource").alias("record_type"),
        F.when(~is_file_header, F.replace(url, F.lit(" "), F.lit("%20"))).alias(
            "target_uri"
        ),
        "date",
        F.when(has_ip_address, F.col("ip_address")).alias("ip_address"),
        F.when(is_http, "application/http; msgtype=response")
        .otherwise(F.col("content_type"))
        .alias("content_type"),
        "http_head",
        "payload",
    )


def convert_arc(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    revisit_bytes: int = 1000,
    precedence: Column | None = None,
) -> DataFrame:
    """Convert the ARC files under `source` to WARC files in `target` and return a manifest of the output files.

    Duplicate payloads become revisit records (see `mark_revisits`). Corrupt records are dropped; use `read_arc` to
    inspect them.
    """
    records_df = to_warc_records(read_arc(spark, source))
    return write_warc(mark_revisits(records_df, revisit_bytes, precedence), target)


def _parse_header(raw_line: bytes, version: int) -> Record | None:
    line = raw_line.decode(errors="replace").rstrip()
    # The version is unknown until after the file header line, so use the v1 pattern, which matches both versions.
    match = _HEADER_LINES[1 if line.startswith(_FILE_HEADER) else version].fullmatch(
        line
    )
    if not match:
        return None
    digits = match["date"].ljust(14, "0")
    try:
        return match.groupdict() | {
            "date": datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]}")
        }
    except ValueError:
        return None


def _uuid5_urn(name: Column) -> Column:
    """Return the version 5 UUID of `name`, formatted as a URN."""
    digest = F.sha1(F.concat(F.lit(NAMESPACE_URL.bytes), name.cast("binary")))
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    segments = [
        F.substring(digest, start, length)
        for start, length in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
    ]
    return F.format_string(
        "urn:uuid:%s-%s-5%s-%s%s-%s", *segments[:3], variant, *segments[3:]
    )
