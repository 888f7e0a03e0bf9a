"""Read and write product dumps as lines of text, stored in files or in a table.

On disk, a dump is a plain or gzip-compressed UTF-8 file, or a ``dump=<name>.d`` directory of
sequentially numbered parts. LF is the only line terminator, and a byte order mark (BOM) at the
start of a file is ignored.
"""

from __future__ import annotations

import math
import posixpath
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    struct,
    url_decode,
    when,
)

from shelfscope.plans.joins import estimated_bytes
from shelfscope.plans.sizing import task_count
from shelfscope.sources.files import Folder, OwnedFolder

BLOCK_LINES_RANGE = (2**10, 2**18)
PART_LINES = 2**22

_RUN_LINES = 128
_PART_PATH = r"^dump=([^/]*)\.d/part=(\d+)/"
_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}


@dataclass(frozen=True)
class DumpLines:
    """Dump lines grouped into *blocks*: size-limited ranges of consecutive lines from one file.

    Parsing works block by block, so neither a huge file nor a huge record has to fit in one task.
    """

    rows: DataFrame
    """``block`` and the ``source`` columns identify a block; ``line_no`` orders its ``line_text``."""

    source: tuple[str, ...]
    """Names of the columns that identify where a line was read from."""

    origin: Column
    """A block's ``file_name`` and position (``place``), from its source and first ``line_no``."""


def read_dump_files(
    spark: SparkSession, path: str, block_lines: int | None = None
) -> DumpLines:
    """Read dump lines from a file, a directory or a glob pattern.

    Large uncompressed files are split across tasks. Gzip is not splittable, so each gzip file is
    decompressed by one task and then parsed in parallel.
    """
    lines_df = _with_split(spark.read.options(**_READ_OPTIONS).text(path))
    base_dir = path.rstrip("/")
    while not Folder(spark, base_dir).is_folder():
        base_dir = posixpath.dirname(base_dir) or "."
    return block_file_lines(lines_df, base_dir, block_lines)


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Hash file metadata to detect added, removed or rewritten dumps without opening them."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return str(
        files_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]
    )


def stream_dump_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream lines of dumps arriving in a directory; pass each batch to :func:`block_file_lines`."""
    return _with_split(spark.readStream.options(**_READ_OPTIONS).text(input_dir))


def block_file_lines(
    lines_df: DataFrame, base_dir: str, block_lines: int | None = None
) -> DumpLines:
    """Assign lines to blocks directly after the scan, while each split is still in file order."""
    block_lines = block_lines or _choose_block_size(lines_df)
    df = lines_df.withColumn("line_no", monotonically_increasing_id()).selectExpr(
        "*", f"xxhash64(line_no div {block_lines}) AS block"
    )
    return DumpLines(
        df,
        ("uri", "split_start"),
        _file_origin(Folder(lines_df.sparkSession, base_dir)),
    )


def block_table_lines(lines_df: DataFrame, block_lines: int | None = None) -> DumpLines:
    """Assign the lines of a ``dump_lines`` table to blocks."""
    block_expr = f"xxhash64(file_name, line_no div {block_lines or _choose_block_size(lines_df)}) AS block"
    origin = expr("struct(file_name, line_no AS place)")
    return DumpLines(lines_df.selectExpr("*", block_expr), ("file_name",), origin)


def write_dump_files(
    lines_df: DataFrame,
    output_dir: str,
    compression: str = "none",
    part_lines: int = PART_LINES,
) -> None:
    """Append the dumps in a ``dump_lines`` table to a directory, one text file per dump.

    Dumps longer than ``part_lines`` lines are split into parts and written in parallel. Lines are
    first concatenated into small chunks across all tasks to reduce each writer's sort overhead.
    """
    num_partitions = task_count(lines_df)
    chunk_keys = ("dump", "part", "run")
    is_first_chunk = "row_number() OVER (PARTITION BY dump, part ORDER BY run) = 1"
    # Readers strip a leading U+FEFF as a BOM, so prepend a real BOM to text that starts with one.
    bom_expr = f"IF({is_first_chunk} AND startswith(text, '\ufeff'), '\ufeff', '')"
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    (
        lines_df.selectExpr("*", "file_name || '.d' AS dump")
        .selectExpr("*", f"greatest(line_no, 0) div {part_lines} AS part")
        .selectExpr("*", f"greatest(line_no, 0) div {_RUN_LINES} AS run")
        .repartition(num_partitions, *chunk_keys)
        .groupBy(*chunk_keys)
        .agg(array_join(sorted_lines, "\n", "").alias("text"))
        .repartition(num_partitions, "dump", "part")
        .selectExpr("dump", "part", f"{bom_expr} || text")
        .write.mode("append")
        .partitionBy("dump", "part")
        .text(output_dir, compression=compression, lineSep="\n")
    )


def deliver_dump_files(
    lines_df: DataFrame, landing_dir: str, part_lines: int = PART_LINES
) -> None:
    """Like :func:`write_dump_files`, but publish each dump atomically to a watched directory."""
    target = Folder(lines_df.sparkSession, landing_dir)
    staging = OwnedFolder(lines_df.sparkSession, target.path(".."), "_delivery")
    write_dump_files(lines_df, staging.path(), part_lines=part_lines)
    target.create()
    for entry in staging.entries():
        if entry.startswith("dump="):
            staging.move(entry, target)
    staging.remove()


def _choose_block_size(lines_df: DataFrame) -> int:
    """Scale blocks with the square root of the input size to balance block size and count."""
    min_lines, max_lines = BLOCK_LINES_RANGE
    return min(max(math.isqrt(estimated_bytes(lines_df)), min_lines), max_lines)


def _with_split(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def _file_origin(base_dir: Folder) -> Column:
    """Build the origin struct, naming each dump by its path under ``base_dir`` without ``.gz``."""
    path = _percent_decode(expr(f"substr(uri, {len(base_dir.uri()) + 2})"))
    is_part = path.rlike(_PART_PATH)
    dump_name = when(is_part, _percent_decode(regexp_extract(path, _PART_PATH, 1)))
    part_number = when(is_part, regexp_extract(path, _PART_PATH, 2).cast("bigint"))
    return struct(
        dump_name.otherwise(regexp_replace(path, r"\.gz$", "")).alias("file_name"),
        struct(part_number.alias("part"), "uri", "split_start", "line_no").alias(
            "place"
        ),
    )


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
