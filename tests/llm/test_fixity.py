"""Tests for WARC fixity checks, using synthetic pages and deliberately corrupted archives."""

import gzip
import shutil
from datetime import datetime, timezone
from random import Random

import pyarrow as pa
import pytest

from shelfscope.llm import fixity, warc
from tests.support import make_df, collect_rows

PAGES_SCHEMA = "page_id long, url string, html string, file string"
CRAWLED_AT = datetime(2025, 1, 1, tzinfo=timezone.utc)
INNER_RECORD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
EDGE_CASE_PAGES = [
    (None, None, None),
    (-1, "http://example.org/a b\r\nX: y", INNER_RECORD),
    (-2, "http://example.org/long", "long " * 500_000),
    (-3, "http://example.org/twice", ""),
    (-3, "http://example.org/twice", ""),
]


@pytest.fixture(scope="module")
def primary(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("first copy")
    texts = [Random(n).randbytes(3000).hex() for n in range(900)]
    rows = [(n, f"http://example.org/{n}", text, "x") for n, text in enumerate(texts)]
    warc.write_archives(
        make_df(spark, PAGES_SCHEMA, rows).coalesce(1),
        str(archive_dir),
        CRAWLED_AT,
        600_000,
    )
    return archive_dir, fixity.build_merkle_tree(spark, str(archive_dir))


def stored(path):
    content = path.read_bytes()
    return [content[r.offset : r.offset + r.length] for r in warc.records(content)]


def test_pages_round_trip_compressed_and_uncompressed(spark, tmp_path):
    pages = make_df(
        spark, PAGES_SCHEMA, [(*page, "x") for page in EDGE_CASE_PAGES]
    ).coalesce(1)
    [(name, count, _)] = warc.write_archives(pages, str(tmp_path), CRAWLED_AT).collect()
    (tmp_path / "plain.warc").write_bytes(
        gzip.decompress((tmp_path / name).read_bytes())
    )
    rows = warc.read_archives(spark, str(tmp_path)).orderBy("file", "offset").collect()
    assert count == 5 and all(row.intact for row in rows)
    assert [row.payload.decode() for row in rows] == [
        html or "" for _, _, html in EDGE_CASE_PAGES
    ] * 2
    assert [row.url for row in rows[:2]] == [
        None,
        "http://example.org/a%20b%0D%0AX:%20y",
    ]
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, str(tmp_path), CRAWLED_AT)


@pytest.mark.parametrize("unpack", [bytes, gzip.decompress])
def test_single_byte_corruption_preserves_record_boundaries(primary, unpack):
    members = [unpack(member) for member in stored(min(primary[0].iterdir()))[:3]]
    for pos in [*range(300), *range(len(members[1]) - 20, len(members[1]))]:
        corrupted = bytearray(members[1])
        corrupted[pos] ^= 0x55
        records = list(warc.records(members[0] + corrupted + members[2]))
        assert [record.length for record in records] == [
            len(member) for member in members
        ]


@pytest.mark.parametrize("unpack", [bytes, gzip.decompress])
def test_streamed_read_matches_in_memory_read(primary, unpack):
    members = [unpack(member) for member in stored(min(primary[0].iterdir()))[:40]]
    members[7] = bytes(2**17 - 1)
    content = b"".join(members)[:-9]
    records = list(
        warc.records(warc.StreamedFile(pa.BufferReader(content), window_bytes=1000))
    )
    assert records == list(warc.records(content))
    assert [n for n, record in enumerate(records) if record.payload is None] == [7, 39]


def test_streamed_files_produce_same_merkle_root(spark, primary, monkeypatch):
    archive_dir, tree = primary
    monkeypatch.setattr(warc, "WHOLE_FILE_BYTES", 599_999)
    has_content = (
        warc.archive_files(spark, str(archive_dir))
        .selectExpr("content IS NOT NULL")
        .collect()
    )
    assert set(has_content) == {(True,), (False,)}
    assert fixity.root_digest(
        fixity.build_merkle_tree(spark, str(archive_dir))
    ) == fixity.root_digest(tree)


def test_diff_matches_duplicates_in_order_and_unidentified_records_by_offset(
    spark, primary, tmp_path
):
    record_a, record_b = stored(min(primary[0].iterdir()))[:2]
    contents = {
        "old": b"junk" + record_a * 3 + record_b + b"x",
        "new": b"JUNK" + record_a * 2 + record_b + b"y",
    }
    for side, content in contents.items():
        (tmp_path / side).mkdir()
        (tmp_path / side / "a.warc.gz").write_bytes(content)
    trees = [fixity.build_merkle_tree(spark, str(tmp_path / side)) for side in contents]
    findings = fixity.diff_merkle_trees(*trees).select(
        "finding", "primary_offset", "replica_offset"
    )
    third_offset = 4 + 2 * len(record_a)
    fourth_offset = 4 + 3 * len(record_a)
    assert collect_rows(findings) == [
        ("altered", 0, 0),
        ("missing", third_offset, None),
        ("missing", fourth_offset + len(record_b), None),
        ("moved", fourth_offset, third_offset),
        ("unexpected", None, third_offset + len(record_b)),
    ]


def test_identical_replicas_have_same_root_and_no_suspect_records(
    spark, primary, tmp_path
):
    archive_dir, tree = primary
    replica = fixity.build_merkle_tree(
        spark, str(shutil.copytree(archive_dir, tmp_path / "replica"))
    )
    assert fixity.root_digest(replica) == fixity.root_digest(tree)
    assert fixity.find_suspect_records(tree, replica).count() == 0


def test_diff_locates_each_corruption_type_and_skips_intact_ranges(
    spark, primary, tmp_path
):
    archive_dir, tree = primary
    files = {path.name: stored(path) for path in sorted(archive_dir.iterdir())}
    corrupted, truncated, reordered, *_ = names = list(files)
    offset = sum(map(len, files[corrupted][:50]))
    files[corrupted][50] = b"\0" + files[corrupted][50][1:]
    files[truncated][-2:] = [files[truncated][-2][:-100]]
    files[reordered][:2] = files[reordered][1::-1]
    files["stray.warc.gz"] = files[names[3]][:1]
    for name, members in files.items():
        (tmp_path / name).write_bytes(b"".join(members))

    replica = fixity.build_merkle_tree(spark, str(tmp_path))
    findings = fixity.diff_merkle_trees(tree, replica).collect()
    assert sorted((row.file, row.finding, row.replica_intact) for row in findings) == [
        (corrupted, "altered", False),
        (truncated, "altered", False),
        (truncated, "missing", None),
        (reordered, "moved", True),
        (reordered, "moved", True),
        ("stray.warc.gz", "unexpected", True),
    ]
    [finding] = [row for row in findings if row.file == corrupted]
    assert (finding.url, finding.replica_offset) == (
        "http://example.org/50",
        offset,
    ) and finding.primary_intact
    assert fixity.find_suspect_records(tree, replica).count() < 2 * 900 / 5


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert (
        warc.write_archives(
            make_df(spark, PAGES_SCHEMA, []), str(tmp_path), CRAWLED_AT
        ).count()
        == 0
    )
    tree = fixity.build_merkle_tree(spark, str(tmp_path))
    assert (
        fixity.root_digest(tree) is None
        and fixity.diff_merkle_trees(tree, tree).count() == 0
    )
