import gzip
import hashlib
from base64 import b32encode
from collections import Counter

import pytest

from stopclock.llm.warc import read_archives, resolve_revisits, write_archives
from stopclock.llm.warc_format import encode_record
from tests.llm.corpus import (
    collect_multiset,
    make_edge_case_documents,
    with_conflicting_columns,
)


def create_pages_df(spark, pages):
    return spark.createDataFrame(
        pages, "page_id long, url string, html string"
    ).coalesce(2)


def resource(target_uri, block, compress=False):
    return encode_record(
        {"WARC-Type": "resource", "WARC-Target-URI": target_uri}, block, compress
    )


@pytest.mark.parametrize(
    ("compress", "split_bytes"), [(True, 1 << 20), (False, 20_000)]
)
def test_pages_round_trip(spark, tmp_path, compress, split_bytes):
    documents = [
        *make_edge_case_documents(),
        (1, resource("quoted", b"\r\n\r\n").decode() * 3),
    ]
    pages = [
        (key, None if key == 903 else f"http://a.test/{key}\r\nX: y", html)
        for key, html in documents
    ]
    archive_dir = f"file:{tmp_path}/the archives"
    files_df = write_archives(
        with_conflicting_columns(create_pages_df(spark, pages)),
        archive_dir,
        compress=compress,
    )
    assert sum(row.records for row in files_df.collect()) == len(pages)

    expected_resolved = Counter()
    expected_stored = Counter()
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = min(
            {doc_id for doc_id, text in documents if (text or "") == (html or "")}
            - {None},
            default=None,
        )
        type_and_reference = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        expected_resolved[
            page_id,
            len(payload),
            b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_reference,
        ] += 1
        expected_stored[page_id, payload if page_id == canonical_id else b""] += 1
    records_df = read_archives(spark, archive_dir, split_bytes)
    assert collect_multiset(records_df, "page_id", "payload") == expected_stored
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert collect_multiset(resolve_revisits(records_df), *columns) == expected_resolved


def test_read_ignores_nested_records_and_reports_corruption(spark, tmp_path):
    # Synthetic archives: records whose payloads are complete archives, and deliberately corrupted files.
    plain_records = [
        resource(f"real-{i}", resource("decoy", b"x" * 30) * 9 * i) for i in range(4)
    ]
    nested_archive = resource("decoy", b"x" * 30, compress=True) * 9
    gzip_members = [
        gzip.compress(resource(f"real-{i}", nested_archive), compresslevel=0)
        for i in range(3)
    ]
    file_contents = {
        "plain.warc": plain_records,
        "members.warc.gz": gzip_members,
        "cut.warc": [plain_records[0], plain_records[3][:-500]],
        "gap.warc": [plain_records[0], b"noise" + plain_records[0] + plain_records[2]],
        "junk.warc": [b"junk" + plain_records[1]],
    }
    expected = Counter()
    for name, parts in file_contents.items():
        (tmp_path / name).write_bytes(b"".join(parts))
        for i, part in enumerate(parts):
            record_type = (
                "resource" if part in plain_records + gzip_members else "unreadable"
            )
            expected[
                f"file:{tmp_path}/{name}",
                sum(map(len, parts[:i])),
                len(part),
                record_type,
            ] += 1
    assert (
        collect_multiset(
            read_archives(spark, str(tmp_path), 400),
            "path",
            "offset",
            "length",
            "record_type",
        )
        == expected
    )


def test_write_skips_deduplicating_small_payloads_and_rejects_existing_output(
    spark, tmp_path
):
    pages_df = create_pages_df(
        spark,
        [(1, "a", "tiny"), (2, "b", "tiny"), (3, "c", "large"), (4, "d", "large")],
    )
    write_archives(pages_df, str(tmp_path), min_revisit_bytes=5)
    revisits_df = read_archives(spark, str(tmp_path)).where("record_type = 'revisit'")
    assert collect_multiset(revisits_df, "page_id", "url") == {(4, "d"): 1}
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path))


def test_empty_input_produces_no_records(spark, tmp_path):
    assert write_archives(create_pages_df(spark, []), str(tmp_path)).collect() == []
    assert resolve_revisits(read_archives(spark, str(tmp_path))).collect() == []
