import base64
import gzip
import hashlib

import pytest

from loanloom.llm import jobs, warc
from loanloom.llm.warc import (
    CorruptArchiveError,
    list_archives,
    read_archives,
    write_archives,
)
from loanloom.session import create_local_df
from tests.helpers import collect_tuples
from tests.llm.samples import generate_text, read_table_rows, with_conflicting_columns


def make_warc_record(name: str, block: bytes, extra_headers: str = "") -> bytes:
    """Build a synthetic WARC record as a third-party tool might write it."""
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:{name}>\r\n{extra_headers}"
    return (
        f"{header}content-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def make_pages_df(spark, rows):
    return create_local_df(spark, rows, "page_id bigint, url string, html string")


def collect_records(records_df) -> list[tuple]:
    id_columns = {
        name: warc.extract_page_id(name) for name in ("record_id", "refers_to")
    }
    return collect_tuples(
        records_df.withColumns(id_columns), *id_columns, "payload_bytes", "payload"
    )


def test_job_round_trips_all_pages(spark, sample_dir):
    expected, first_id_by_payload = [], {}
    for row in sorted(
        read_table_rows(sample_dir, "pages"), key=lambda row: row["page_id"]
    ):
        payload = (row["html"] or "").encode()
        original_id = first_id_by_payload.setdefault(payload, row["page_id"])
        type_and_ref = (
            ("response", None)
            if original_id == row["page_id"]
            else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((row["page_id"], len(payload), digest, *type_and_ref, True))
    assert collect_tuples(jobs.web_archive_round_trip(spark, sample_dir)) == expected


@pytest.mark.parametrize("compress", [False, True])
def test_edge_case_pages_round_trip(spark, tmp_path, compress):
    nested_warc = (make_warc_record("inner", b"x") * 2).decode()
    long_text = generate_text(1, 300_000) + "é"
    # The second URL simulates a CRLF header injection attempt.
    urls = [
        None,
        "http://example.test/a b\r\nWARC-Type: forged",
        *["http://example.test/"] * 7,
    ]
    htmls = [None, "", nested_warc, nested_warc, long_text, "ab", "ab", "ab", "no id"]
    rows = zip([1, 2, 4, -3, 5, 6, 7, 7, None], urls, htmls)
    pages_df = with_conflicting_columns(make_pages_df(spark, rows))
    output_dir = str(tmp_path / "a crawl")
    files = write_archives(pages_df, output_dir, compress=compress, file_bytes=900)
    records_df = read_archives(files, range_bytes=1 << 20)
    assert collect_records(records_df) == [
        (-3, None, len(nested_warc), nested_warc.encode()),
        (1, None, 0, b""),
        (2, 1, 0, None),
        (4, -3, len(nested_warc), None),
        (5, None, len(long_text) + 1, long_text.encode()),
        (6, None, 2, b"ab"),
        (7, 6, 2, None),
        (7, 6, 2, None),
    ]
    assert ("http://example.test/a%20b%0D%0AWARC-Type:%20forged",) in collect_tuples(
        records_df, "url"
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = make_pages_df(
        spark, [(n, None, html) for n, html in enumerate(["a", "a", "bc", "bc"])]
    )
    records_df = read_archives(
        write_archives(pages_df, str(tmp_path), min_revisit_bytes=2)
    )
    assert [row[:2] for row in collect_records(records_df)] == [
        (0, None),
        (1, None),
        (2, None),
        (3, 2),
    ]
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("archives/*")
    )
    assert content.count(b"WARC/1.1\r\nWARC-Type: response\r\n") == 3


def test_ignores_records_nested_in_payloads_regardless_of_split_boundaries(
    spark, tmp_path
):
    def make_gzip_member(data: bytes) -> bytes:
        return gzip.compress(data, compresslevel=0)

    nested = [make_warc_record(f"inner-{n}", b"y" * 40) for n in range(6)]
    # Strip the trailing CRLFs so the nested records run directly into the next top-level record.
    plain = [
        make_warc_record(f"plain-{n}", b"".join(nested[:n])[:-4]) for n in range(7)
    ]
    gzipped = [
        make_warc_record(f"zipped-{n}", b"".join(map(make_gzip_member, nested[:n])))
        for n in range(7)
    ]
    (tmp_path / "a b.warc").write_bytes(b"".join(plain))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(make_gzip_member, gzipped)))
    (tmp_path / "empty.warc").touch()
    records_df = read_archives(
        list_archives(spark, f"{tmp_path}/*.warc*"), range_bytes=97
    )
    expected = [
        (f"urn:{prefix}-{n}",) for prefix in ("plain", "zipped") for n in range(7)
    ]
    assert collect_tuples(records_df, "record_id") == expected


def test_truncated_file_raises_unless_skip_damaged_ends_is_set(spark, tmp_path):
    # Deliberately corrupt: the second record has a bad digest and the third is truncated.
    bad_digest_record = make_warc_record(
        "b", b"2", "WARC-Payload-Digest:\r\n sha1:AAAA\r\n"
    )
    complete_records = make_warc_record("a", b"1") + bad_digest_record
    (tmp_path / "cut.warc").write_bytes(
        complete_records
        + make_warc_record("c", make_warc_record("inner", b"3") + b"rest")[:-6]
    )
    files = list_archives(spark, str(tmp_path))
    with pytest.raises(CorruptArchiveError, match=f"byte {len(complete_records)} of"):
        read_archives(files)
    records_df = read_archives(files, skip_damaged_ends=True, with_payloads=False)
    assert collect_tuples(records_df, "record_id", "is_intact") == [
        ("urn:a", True),
        ("urn:b", False),
    ]
