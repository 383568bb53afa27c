"""Tests for ARC and WARC archives. All captures, including the deliberately corrupted ones, are synthetic."""

import gzip
import hashlib
import io
import zlib
from base64 import b32encode
from collections import Counter
from datetime import datetime
from pathlib import Path
from uuid import UUID

import pytest

from fundsieve.llm.arc import to_warc_records, convert_arc, parse_arc, read_arc
from fundsieve.llm.warc import mark_revisits, parse_warc, read_warc, write_warc
from tests.helpers import to_multiset
from tests.llm.corpus import add_conflicting_columns

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# This payload mimics record headers; only the declared length distinguishes them from real records.
HTTP_BODY = (
    b"\nhttp://inner.example/ 192.0.2.9 20010101000000 text/html 3\n\r\n\r\nWARC/1.1\r\n\xff\x00"
    * 20
)
RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, date timestamp_ntz, ip_address string, "
    "content_type string, http_head binary, payload binary"
)


def make_arc_records(
    version: int, *captures: tuple[str, str, str, bytes]
) -> list[bytes]:
    v2_fields = " 200 - - 0 made-up.arc" if version == 2 else ""
    file_header = (
        "filedesc://made-up.arc",
        "19990101000000",
        "text/plain",
        f"{version} 0 tests\nURL ...\n".encode(),
    )
    return [
        f"{url} 192.0.2.1 {date} {content_type}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
        for url, date, content_type, block in (file_header, *captures)
    ]


@pytest.fixture
def legacy_dir(tmp_path: Path) -> str:
    v1_records = make_arc_records(
        1,
        (
            "http://a.example/late copy",
            "20030101000000",
            "text/html",
            HTTP_HEADER + HTTP_BODY,
        ),
        (
            "http://a.example/small",
            "199901020304",
            "text/html; charset=latin1",
            HTTP_HEADER + b"small",
        ),
        (
            "dns:a.example",
            "19990101000000",
            "text/dns",
            b"a.example. 60 IN A 192.0.2.1",
        ),
    )
    v2_records = make_arc_records(
        2,
        (
            "http://b.example/original",
            "20020310023000",
            "text/html",
            HTTP_HEADER.replace(b"\r", b"") + HTTP_BODY,
        ),
        (
            "http://b.example/small",
            "20020101000000",
            "text/html",
            HTTP_HEADER + b"small",
        ),
        ("ftp://b.example/empty", "20020101000000", "no-type", b""),
    )
    arc_dir = tmp_path / "old crawl"
    arc_dir.mkdir()
    (arc_dir / "first.arc").write_bytes(b"".join(v1_records))
    (arc_dir / "second.arc.gz").write_bytes(b"".join(map(gzip.compress, v2_records)))
    return str(arc_dir)


def test_converts_arc_v1_and_v2_with_types_dates_digests_and_revisits(
    spark, legacy_dir, tmp_path
):
    files = convert_arc(spark, legacy_dir, str(tmp_path / "new crawl"))
    records = read_warc(spark, str(tmp_path / "new crawl"))
    captures = {
        row.target_uri: row
        for row in records.filter("record_type != 'warcinfo'").collect()
    }

    assert to_multiset(records, "error") == {
        (None,): files.groupBy().sum("records").first()[0]
    }
    assert {
        uri: (row.record_type, row.date, bytes(row.payload[:5]))
        for uri, row in captures.items()
    } == {
        "http://a.example/late%20copy": ("revisit", datetime(2003, 1, 1), b""),
        "http://a.example/small": ("response", datetime(1999, 1, 2, 3, 4), b"small"),
        "dns:a.example": ("response", datetime(1999, 1, 1), b"a.exa"),
        "http://b.example/original": (
            "response",
            datetime(2002, 3, 10, 2, 30),
            HTTP_BODY[:5],
        ),
        "http://b.example/small": ("response", datetime(2002, 1, 1), b"small"),
        "ftp://b.example/empty": ("resource", datetime(2002, 1, 1), b""),
    }
    revisit = captures["http://a.example/late%20copy"]
    original = captures["http://b.example/original"]
    assert (revisit.refers_to, revisit.http_head, original.payload) == (
        original.record_id,
        HTTP_HEADER,
        HTTP_BODY,
    )
    assert (
        revisit.payload_digest
        == original.payload_digest
        == hashlib.sha1(HTTP_BODY).hexdigest()
    )


def test_record_ids_are_unique_deterministic_uuids(spark, legacy_dir):
    ids, rerun_ids = (
        to_multiset(to_warc_records(read_arc(spark, legacy_dir)), "record_id")
        for _ in range(2)
    )
    assert ids == rerun_ids and len(ids) == 8
    assert all(
        UUID(record_id).urn == record_id and UUID(record_id).version == 5
        for (record_id,) in ids
    )


def test_writes_record_as_gzip_member_in_standard_warc_format(spark, tmp_path):
    row = (
        "urn:x:1",
        "resource",
        "file:a\nb",
        datetime(2001, 2, 3, 4, 5, 6),
        None,
        "text/plain",
        None,
        b"abc",
    )
    write_warc(spark.createDataFrame([row], RECORD_SCHEMA), str(tmp_path))
    (file,) = tmp_path.iterdir()
    decompressor = zlib.decompressobj(wbits=31)
    digest = b32encode(hashlib.sha1(b"abc").digest()).decode()

    assert f"WARC-Filename: {file.name}\r\n".encode() in decompressor.decompress(
        file.read_bytes()
    )
    assert gzip.decompress(decompressor.unused_data).decode().split("\r\n") == [
        *(
            "WARC/1.1",
            "WARC-Type: resource",
            "WARC-Record-ID: <urn:x:1>",
            "WARC-Date: 2001-02-03T04:05:06Z",
        ),
        *(
            "WARC-Target-URI: file:a%0Ab",
            f"WARC-Payload-Digest: sha1:{digest}",
            f"WARC-Block-Digest: sha1:{digest}",
        ),
        *("Content-Type: text/plain", "Content-Length: 3", "", "abc", "", ""),
    ]
    with pytest.raises(FileExistsError):
        write_warc(spark.createDataFrame([row], RECORD_SCHEMA), str(tmp_path))


def test_corrupt_records_do_not_affect_valid_records(spark, tmp_path):
    header, valid_arc = make_arc_records(
        1, ("http://a.example/", "20010101000000", "text/html", HTTP_HEADER)
    )
    corrupt_arc = (
        header
        + b"no header\nat all\n"
        + valid_arc
        + valid_arc.replace(b"20010101", b"20011301")
        + valid_arc
        + valid_arc[:-9]
    )
    errors = [record["error"] for record in parse_arc(io.BytesIO(corrupt_arc))]
    assert errors == [
        None,
        "unreadable header line",
        None,
        "unreadable header line",
        None,
        "shorter than declared",
    ]

    valid_warc = b"WARC/1.0\r\nContent-Type: text/plain;\r\n folded\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"
    bad_digest_warc = valid_warc.replace(
        b"Content-Type", b"WARC-Block-Digest: sha1:" + b"0" * 40 + b"\r\nContent-Type"
    )
    errors = [
        record["error"]
        for record in parse_warc(
            io.BytesIO(b"junk\n" + valid_warc + bad_digest_warc + valid_warc[:-5])
        )
    ]
    assert errors == [
        "unreadable header",
        None,
        "wrong block digest",
        "shorter than declared",
    ]

    (tmp_path / "cut.arc.gz").write_bytes(
        gzip.compress(header + valid_arc) + gzip.compress(valid_arc)[:20]
    )
    assert to_multiset(read_arc(spark, str(tmp_path)), "error") == {
        (None,): 2,
        ("broken compression",): 1,
    }


@pytest.mark.parametrize("version", [1, 2])
@pytest.mark.parametrize(
    "length", [b"2", b"30", b"100", b"9" * 15, b"9" * 5000], ids=len
)
def test_incorrect_arc_length_does_not_drop_subsequent_records(version, length):
    captures = [
        (f"http://{name}.example/", "20010101000000", "text/plain", b"hello")
        for name in "abcd"
    ]
    header, first, *subsequent = make_arc_records(version, *captures)
    corrupt_arc = b"".join(
        [header, first.replace(b" 5\n", b" %b\n" % length), *subsequent]
    )
    _, invalid, *valid = parse_arc(io.BytesIO(corrupt_arc))
    assert invalid["error"] and invalid["offset"] == len(header)
    assert [
        (record["offset"], record["payload"], record["error"]) for record in valid
    ] == [(corrupt_arc.index(record), b"hello", None) for record in subsequent]


def test_arc_length_may_include_trailing_newline():
    header, record = make_arc_records(
        1, ("http://a.example/", "20010101000000", "text/plain", b"hello")
    )
    records = parse_arc(io.BytesIO(header + record.replace(b" 5\n", b" 6\n") * 2))
    assert [(record["payload"], record["error"]) for record in records][1:] == [
        (b"hello\n", None)
    ] * 2


@pytest.mark.parametrize("length", [-1, 2, 25, 10**15])
def test_incorrect_warc_length_does_not_drop_subsequent_records(length):
    template = b"WARC/1.1\r\nContent-Length: %d\r\n\r\nhello\r\n\r\n"
    invalid, *valid = parse_warc(io.BytesIO(template % length + template % 5 * 3))
    assert (
        invalid["error"]
        and [(record["payload"], record["error"]) for record in valid]
        == [(b"hello", None)] * 3
    )


def test_edge_case_rows_round_trip(spark, tmp_path):
    def make_response(record_id, payload):
        return (
            record_id,
            "response",
            "http://a.example/",
            datetime(2001, 1, 1),
            None,
            "application/http",
            HTTP_HEADER,
            payload,
        )

    rows = [
        (None,) * 8,
        *[make_response("a", b"x" * 999)] * 2,
        *(make_response(name, b"y" * 1000) for name in "cb"),
    ]
    records = add_conflicting_columns(
        spark.createDataFrame(
            [*rows, make_response("d", HTTP_BODY * 3000)], RECORD_SCHEMA
        ),
        "original",
    )
    write_warc(mark_revisits(records), str(tmp_path / "odd"))
    stored_df = read_warc(spark, str(tmp_path / "odd")).filter(
        "record_type IS DISTINCT FROM 'warcinfo'"
    )
    assert to_multiset(
        stored_df.selectExpr("record_id", "refers_to", "length(payload)")
    ) == Counter(
        [
            (None, None, 0),
            ("b", None, 1000),
            ("c", "b", 0),
            ("d", None, len(HTTP_BODY) * 3000),
        ]
        + [("a", None, 999)] * 2
    )


def test_handles_empty_input(spark, tmp_path):
    assert write_warc(
        spark.createDataFrame([], RECORD_SCHEMA), str(tmp_path / "none")
    ).isEmpty()
    assert read_warc(spark, str(tmp_path / "none")).isEmpty()
    assert convert_arc(
        spark, str(tmp_path / "none"), str(tmp_path / "converted")
    ).isEmpty()
