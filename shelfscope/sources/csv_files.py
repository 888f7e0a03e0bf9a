"""CSV exports that round-trip without data loss."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfscope.sources.files import Folder

# Fields may contain line breaks, so files are not splittable and their size must be capped.
_MAX_ROWS_PER_FILE = 1_000_000

_EXPORT_FILES = "{part-*.csv,.*.crc,_SUCCESS,_temporary}"

# RFC 4180 quoting. Spark's defaults would trim values and escape quotes with a backslash.
_FORMAT = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write ``df`` as CSV in parallel, with a header per file, overwriting any previous export.

    Nulls are written as empty fields and empty strings as ``""``. Sort order is preserved within
    each file and across files in name order. An empty DataFrame produces a header-only file.
    Raises :class:`FileExistsError` if the directory contains anything other than an export.
    """
    target = Folder(df.sparkSession, output_dir)
    if target.count("*") > target.count(_EXPORT_FILES):
        raise FileExistsError(
            f"{output_dir} holds files that are not part of a CSV export"
        )
    df.write.mode("overwrite").options(
        **_FORMAT, maxRecordsPerFile=_MAX_ROWS_PER_FILE
    ).csv(output_dir)


def read_csv(
    spark: SparkSession, input_dir: str, schema: StructType | str
) -> DataFrame:
    """Read CSV files written by :func:`write_csv` using the given schema."""
    # Spark only distinguishes an empty field from "" if the null marker never occurs in the data.
    reader = spark.read.options(**_FORMAT, multiLine=True, nullValue=uuid.uuid4().hex)
    return reader.schema(schema).csv(input_dir)


def export_csv(df: DataFrame, output_dir: str) -> DataFrame:
    """Write ``df`` as CSV and return the data read back from the export."""
    write_csv(df, output_dir)
    return read_csv(df.sparkSession, output_dir, df.schema)
