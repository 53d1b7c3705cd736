"""Test lossless WARC round trips and format compliance."""

import gzip
import zlib
from base64 import b32encode
from collections import Counter
from hashlib import sha1, sha256
from pathlib import Path

import pytest

from outlay.llm import queries, warc
from outlay.llm.inputs import SCHEMAS
from outlay.llm.warc_files import read_file
from tests.helpers import make_df, read_table_rows, collect_sorted_tuples
from tests.llm.support import generate_text, add_conflicting_columns

# A synthetic page body that mimics WARC record framing.
EMBEDDED_WARC_HEADERS = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00\xe9" * 5


def split_gzip_members(data: bytes) -> list[bytes]:
    members = []
    while data:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    return members


def test_archived_pages_match_reference(spark, corpus):
    expected, first_id_by_payload = [], {}
    for page in sorted(
        read_table_rows(corpus, "pages"), key=lambda page: page["page_id"]
    ):
        payload = (page["html"] or "").encode()
        original_id = first_id_by_payload.get(payload) if len(payload) >= 100 else None
        first_id_by_payload.setdefault(payload, page["page_id"])
        record_type = "response" if original_id is None else "revisit"
        digest = sha256(payload).hexdigest()
        expected.append(
            (page["page_id"], len(payload), digest, record_type, original_id)
        )
    assert collect_sorted_tuples(queries.archived_pages(spark, corpus)) == expected


def test_duplicate_payloads_are_stored_once_and_round_trip(
    spark, as_if_large, tmp_path
):
    at_limit, below_limit = "\xe9" * 50, "x" * 99
    pages = [
        (9, "http://a.example/\r\nWARC-Type: x", EMBEDDED_WARC_HEADERS, -4),
        (-4, "http://b.example/", EMBEDDED_WARC_HEADERS, None),
        (-4, "http://b.example/", EMBEDDED_WARC_HEADERS, -4),
        (None, None, EMBEDDED_WARC_HEADERS, -4),
        (1, "", None, None),
        (2, None, "", None),
        (3, "c", below_limit, None),
        (4, "d", below_limit, None),
        (5, "e", generate_text(0, 50_000), None),
        *((10 + i, "hot", at_limit, 10 if i else None) for i in range(20)),
    ]
    raw_dir = tmp_path / "as captured"
    deduplicated_dir = tmp_path / "stored"
    pages_df = make_df(
        spark, [page[:3] for page in pages], SCHEMAS["pages"]
    ).repartition(2)
    warc.write_pages(
        add_conflicting_columns(pages_df, "payload", "file"),
        str(raw_dir),
        file_bytes=3000,
    )
    (raw_dir / "of-a-failed-task.warc.gz").write_bytes(b"half")
    warc.deduplicate(spark, str(raw_dir), str(deduplicated_dir))

    result_df = warc.read_pages(spark, str(deduplicated_dir))
    actual = collect_sorted_tuples(
        result_df, "page_id", "payload", "payload_bytes", "record_type", "refers_to"
    )
    assert Counter(actual) == Counter(
        (
            page_id,
            payload,
            len(payload),
            "response" if original_id is None else "revisit",
            original_id,
        )
        for page_id, _, html, original_id in pages
        for payload in [(html or "").encode()]
    )

    files = [
        split_gzip_members(file.read_bytes())
        for file in deduplicated_dir.glob("*.warc.gz")
    ]
    assert len(files) > 2 and all(
        b"WARC-Type: warcinfo\r\n" in file[0] for file in files
    )
    records = [record for file in files for record in file[1:]]
    assert (
        len(records) == len(pages)
        and sum(EMBEDDED_WARC_HEADERS.encode() in record for record in records) == 1
    )
    references = collect_sorted_tuples(
        warc.read_records(spark, str(deduplicated_dir)), "record_id", "refers_to_record"
    )
    response_ids = {
        record_id for record_id, target_id in references if target_id is None
    }
    assert (
        len(dict(references)) == len(pages)
        and {target_id for _, target_id in references if target_id} <= response_ids
    )


def make_third_party_record(
    record_type: str, number: int, block: bytes, *fields: str
) -> bytes:
    """Build a synthetic third-party WARC record with lowercase field names."""
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"warc-record-id: <urn:made-up:{number}>",
        f"warc-date: 2020-01-{number:02}T00:00:00Z",
        f"warc-target-uri: <http://{number}.example/>",
        "content-type: Application/HTTP;\r\n\tmsgtype=response",
        f"content-length: {len(block)}",
        *fields,
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_third_party_archive_is_read_resolved_and_deduplicated(spark, tmp_path):
    page = generate_text(0, 50).encode()
    http_header = b"HTTP/1.1 200 OK\r\n\r\n"
    chunks = b"".join(
        b"%x\r\n%s\r\n" % (len(part), part) for part in (page[:30], page[30:], b"")
    )
    chunked_response = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + chunks
    digest_field = (
        f"warc-payload-digest: sha1:{b32encode(sha1(page).digest()).decode()}"
    )
    uri_field = "warc-refers-to-target-uri: http://2.example/"
    concurrent_fields = [
        f"warc-concurrent-to: <urn:made-up:{number}>" for number in (2, 99)
    ]
    uncompressed_records = [
        make_third_party_record("response", 2, chunked_response),
        make_third_party_record("request", 7, b"GET /", *concurrent_fields),
    ]
    records_to_compress = [
        make_third_party_record("response", 1, http_header + page, digest_field),
        make_third_party_record("revisit", 3, http_header, digest_field),
        make_third_party_record(
            "revisit", 4, b"", "warc-refers-to: <urn:made-up:2>", digest_field
        ),
        make_third_party_record(
            "revisit",
            5,
            http_header,
            uri_field,
            "warc-refers-to-date: 2020-01-02T00:00:00Z",
        ),
        make_third_party_record(
            "revisit", 6, http_header, "warc-payload-digest: sha1:" + "A" * 32
        ),
    ]
    crawl_dir = tmp_path / "crawl"
    deduplicated_dir = str(tmp_path / "stored")
    (crawl_dir / "day 2").mkdir(parents=True)
    (crawl_dir / "a.warc").write_bytes(b"".join(uncompressed_records))
    (crawl_dir / "day 2" / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records_to_compress))
    )
    (crawl_dir / "index.cdx").write_text("no archive")

    def read_captures(archive_dir: str) -> list[tuple]:
        pages = collect_sorted_tuples(
            warc.read_pages(spark, archive_dir), "url", "refers_to_url", "payload"
        )
        return [
            (url[7], original_url and original_url[7], payload)
            for url, original_url, payload in pages
        ]

    unchanged = [("1", None, page), ("3", "1", page)]
    unresolved = ("6", None, None)
    duplicates = [("2", None, page), ("4", "2", page), ("5", "2", page)]
    assert read_captures(str(crawl_dir)) == sorted(
        [*unchanged, *duplicates, unresolved]
    )
    warc.deduplicate(spark, str(crawl_dir), deduplicated_dir)
    assert read_captures(deduplicated_dir) == sorted(
        [*unchanged, *((number, "1", page) for number in "245"), unresolved]
    )

    records = [
        record
        for file in Path(deduplicated_dir).glob("*.warc.gz")
        for record in read_file(f"file:{file}")
    ]
    fields = {record.uri("WARC-Target-URI")[7]: record.fields for record in records}
    assert (
        fields["7"]["WARC-Concurrent-To"]
        == fields["2"]["WARC-Record-ID"] + "\n<urn:made-up:99>"
    )
    assert sum(page[40:] in record.block for record in records) == 1


def test_truncated_file_raises_error(tmp_path):
    truncated_record = (
        b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 50\r\n\r\nshort"
    )
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(truncated_record))
    with pytest.raises(ValueError, match="cut short"):
        list(read_file(f"file:{tmp_path}/cut.warc.gz"))
