"""Tests for the dump grammar and for consistent parsing across file formats and input splits.

All dumps here, including the corrupt lines, are synthetic.
"""

import gzip
from datetime import date

import pytest

from shelfscope.operators import dump_checks, parsing
from shelfscope.schema import DUMP_LINES
from shelfscope.sources.dump_files import (
    block_table_lines,
    read_dump_files,
    write_dump_files,
)
from tests.sample_dump import SAMPLE_DUMP, dump_lines, review_line
from tests.support import (
    make_catalogue,
    changed_settings,
    make_df,
    physical_plan,
    product,
    collect_rows,
)


def make_record_lines(spark, *lines, block_lines=2):
    raw_df = make_df(spark, DUMP_LINES.ddl, dump_lines(dump="\n".join(lines))[::-1])
    return parsing.locate_lines(block_table_lines(raw_df, block_lines))


def parsed(spark, *lines):
    return parsing.with_review_fields(make_record_lines(spark, *lines))


@pytest.fixture(scope="module")
def sample_lines(spark):
    return collect_rows(make_record_lines(spark, SAMPLE_DUMP, block_lines=1000))


@pytest.mark.parametrize("block_lines", [1, 7])
def test_parsing_is_independent_of_block_size(spark, sample_lines, block_lines):
    assert (
        collect_rows(make_record_lines(spark, SAMPLE_DUMP, block_lines=block_lines))
        == sample_lines
    )


@pytest.mark.parametrize(
    "name, content",
    [
        ("dump", SAMPLE_DUMP.encode()),
        ("dump", SAMPLE_DUMP.replace("\n", "\r\n").encode()),
        ("dump", SAMPLE_DUMP.replace("\n ", "\n\t\u00a0").rstrip().encode()),
        ("dump.gz", gzip.compress(SAMPLE_DUMP.encode())),
    ],
    ids=["plain", "crlf", "odd indents and no final newline", "gzip"],
)
def test_parsing_is_independent_of_file_format_and_splits(
    spark, sample_lines, tmp_path, name, content
):
    (tmp_path / name).write_bytes(content)
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        lines = read_dump_files(spark, str(tmp_path), block_lines=3)
        assert name.endswith(".gz") or lines.rows.rdd.getNumPartitions() > 10
        assert collect_rows(parsing.locate_lines(lines)) == sample_lines


def test_file_names_are_relative_to_input_path(spark, tmp_path):
    root = tmp_path / "my dumps"
    for name in ("a/x.txt", "b/x.txt", "b/1+1 = 100%.txt"):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text("Id: 1")

    def read_file_names(path):
        lines_df = parsing.locate_lines(read_dump_files(spark, str(path)))
        return [name for (name,) in collect_rows(lines_df, "file_name")]

    assert read_file_names(root) == ["a/x.txt", "b/1+1 = 100%.txt", "b/x.txt"]
    assert read_file_names(root / "*" / "x.txt") == ["a/x.txt", "b/x.txt"]
    assert read_file_names(root / "a" / "x.txt") == ["x.txt"]


@pytest.mark.parametrize(
    "compression, part_lines, files", [("none", 20, 3), ("gzip", 1000, 1)]
)
def test_dumps_round_trip_with_single_scan(
    spark, as_if_large, tmp_path, compression, part_lines, files
):
    file_names = [
        "007",
        "_hidden",
        "a b+c%20=é/x.gz",
        "",
        "x._COPYING_",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    text_by_file = dict.fromkeys(file_names, SAMPLE_DUMP) | {
        "marked": "\ufeffId: 1\n" * 50
    }
    raw_df = make_df(spark, DUMP_LINES.ddl, dump_lines(**text_by_file)[::-1])
    write_dump_files(raw_df.repartition(5), str(tmp_path), compression, part_lines)
    assert len(list(tmp_path.glob("*/*/part-*"))) == files * len(text_by_file)
    reloaded_df = parsing.locate_lines(read_dump_files(spark, str(tmp_path)))
    assert collect_rows(reloaded_df) == collect_rows(
        parsing.locate_lines(block_table_lines(raw_df))
    )
    plan_above_scan = physical_plan(reloaded_df).split("FileScan")[0]
    assert plan_above_scan.count("Exchange") == 1
    for df in (reloaded_df, parsing.extract_products(reloaded_df)):
        df.collect()
        assert physical_plan(df).split("== Initial Plan ==")[0].count("FileScan") == 1


def test_only_leading_id_label_starts_a_record(spark):
    lines_df = make_record_lines(
        spark, "intro", "Id: 1", "", "see Id: 2\u2028Id: 3", "id: 4", "\tId: 1 \r"
    )
    assert collect_rows(parsing.record_texts(lines_df)) == [
        ("dump", 1, 3, "Id: 1\nsee Id: 2\u2028Id: 3\nid: 4"),
        ("dump", 2, 1, "Id: 1"),
    ]


def test_parses_product_fields(spark):
    lines_df = make_record_lines(
        spark,
        *(
            "Id:+7",
            "ASIN: 007",
            "title: first",
            "title: Maps subtitle: x",
            "salesrank: -0",
        ),
        *(
            "Id: 9223372036854775808",
            "group: Book",
            "group:",
            "salesrank: 5",
            "salesrank: 1.0",
        ),
        *("Id: ٣", "Title: no", "title: a \t b\u3000", "salesrank: 99999999999"),
    )
    assert collect_rows(parsing.extract_products(lines_df).drop("file_name")) == [
        (1, 7, "007", "Maps sub", None, 0),
        (2, None, None, None, "", None),
        (3, None, None, "a \t b", None, 99999999999),
    ]


def test_links_use_preceding_asin_and_tags_use_last_asin_in_record(spark):
    lines_df = make_record_lines(
        spark,
        *(
            "similar: 1 P",
            "|P",
            "Id: 1",
            "ASIN: Z",
            "Id: 2",
            "similar: 1 A",
            "| a [1] ||\tb|",
        ),
        *("ASIN: X", "similar:2 A\u00a0B", "similar:", "|", "ASIN: Y"),
    )
    links_df = parsing.extract_links(lines_df)
    assert collect_rows(links_df, "asin", "similar_asin") == [("X", "B"), (None, "A")]
    tags_df = parsing.extract_tags(lines_df, parsing.extract_products(lines_df))
    assert collect_rows(tags_df, "asin", "category_name", "depth") == [
        ("Y", "a [1]", 1),
        ("Y", "b", 2),
    ]


def test_parses_review_lines_and_rejects_invalid_dates(spark):
    lines_df = parsed(
        spark,
        review_line("preamble"),
        "Id: 1",
        review_line("early"),
        "ASIN: X",
        "* 12020-02-29\u00a0CUSTOMER:$1\\é RATING:09 votes:99999999999999999999 helpful:3x",
        review_line("first", "0001-1-1") + " " + review_line("second"),
        "title: " + review_line("labelled"),
        review_line("negative", votes=-1),
        *(
            review_line(day=day)
            for day in ("2021-2-29", "0000-1-1", "2020-13-1", "2020-1-0")
        ),
    )
    columns = ("customer_id", "asin", "review_date", "rating", "votes", "helpful")
    assert collect_rows(parsing.extract_reviews(lines_df), *columns) == [
        ("$1\\é", "X", date(2020, 2, 29), 9, None, 3),
        ("early", None, date(2020, 1, 2), 5, 1, 1),
        ("first", "X", date(1, 1, 1), 5, 1, 1),
    ]
    rejected_dates = [
        text for (text,) in collect_rows(parsing.review_rejects(lines_df), "date_text")
    ]
    assert rejected_dates == ["0000-1-1", "2020-1-0", "2020-13-1", "2021-2-29"]


MALFORMED_DUMPS = {
    "title: x\nId: 1\nASIN: A": [(0, "stray_field")],
    "|Books[1]": [(0, "stray_field")],
    review_line(): [(0, "stray_field")],
    "similar: 1 A\n" + review_line(day="2020-2-30"): [],
    "Id: one\nASIN: A": [(1, "bad_id")],
    "Id: 1": [(1, "bad_asin")],
    "Id: 1\nASIN:": [(1, "bad_asin")],
    "Id: 1\nASIN: A\nASIN: B": [(1, "bad_asin")],
    "Id: 1\nASIN: 12345678901\n" + review_line(): [(1, "bad_asin")],
    f"Id: 1\nASIN: {'😀' * 10}\nASIN: {'😀' * 10}\nId: 1\nASIN: A\nsalesrank: junk": [],
    f"Id: 1\nASIN: A\ngroup: {'g' * 51}": [(1, "long_group")],
    f"Id: 1\nASIN: A\ngroup: {'g' * 51}\ngroup: {'g' * 50}": [],
    "Id: 1\nASIN: A\nsalesrank: -2147483649": [(1, "big_rank")],
    f"Id: 1\nASIN: A\nsalesrank: {'9' * 30}": [(1, "big_rank")],
    f"Id: 1\n{review_line()}\nASIN: A": [(1, "bad_review")],
    "Id: 1\nASIN: A\n" + review_line(rating=6): [(1, "bad_review")],
    "Id: 1\nASIN: A\n" + review_line(rating=6, day="2020-2-30"): [],
    "Id: 1\nASIN: A\n" + review_line("c" * 71): [(1, "bad_review")],
    "Id: 1\nASIN: A\n" + review_line(votes=2**31): [(1, "bad_review")],
    "Id:\n"
    + review_line(helpful=2**64): [(1, "bad_asin"), (1, "bad_id"), (1, "bad_review")],
}


def test_validation_detects_every_error_type(spark):
    raw_df = make_df(
        spark, DUMP_LINES.ddl, dump_lines(**{text: text for text in MALFORMED_DUMPS})
    )
    lines_df = parsing.with_review_fields(
        parsing.locate_lines(block_table_lines(raw_df))
    )
    assert collect_rows(
        dump_checks.dump_faults(dump_checks.validate_records(lines_df))
    ) == sorted(
        (text, *error) for text, errors in MALFORMED_DUMPS.items() for error in errors
    )


def test_last_declared_count_is_compared_with_actual_count(spark):
    lines_df = parsed(
        spark,
        *(
            "Id: 1",
            "similar: 1 A",
            "similar: 1 B",
            "categories: 2",
            "|a",
            "categories: many",
        ),
        *(
            "reviews: total: 9 downloaded: 2",
            review_line(),
            review_line(day="2020-2-30"),
        ),
        *("Id: 2", "categories: +1", "reviews: downloaded:", "similar: 1 A"),
    )
    assert collect_rows(dump_checks.count_mismatches(lines_df).drop("file_name")) == [
        (1, "reviews", 2, 1),
        (1, "similar", 1, 2),
        (2, "categories", 1, 0),
    ]


def test_change_detection_compares_latest_record_with_stored_product(spark):
    lines_df = make_record_lines(
        spark, "Id: 5\nASIN: A", "Id: 1\nASIN: A\ngroup: Book", "Id: 2\nASIN: B"
    )
    stored_df = make_catalogue(
        spark, products=[product(1, "A", salesrank=3, title="Old")]
    )["products"]
    assert collect_rows(
        dump_checks.catalog_changes(parsing.extract_products(lines_df), stored_df)
    ) == [
        ("A", "salesrank", "3", None),
        ("A", "title", "Old", "Sem Nome"),
    ]
