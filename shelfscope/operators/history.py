"""Sales rank history per product, as validity intervals (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfscope.plans.ordering import ordered_slices

_WITHIN_SLICE_WINDOW = "PARTITION BY asin, slice ORDER BY seq"
_ACROSS_SLICES_WINDOW = "PARTITION BY asin ORDER BY slice"


def salesrank_history(observations: DataFrame) -> DataFrame:
    """Return one row per run of equal ``salesrank`` in an ASIN's observations, in ``seq`` order.

    ``to_seq`` is the start of the next version, or null for the current one. An ASIN with many
    observations spans several slices. Runs are detected within each slice, then one summary row
    per slice is used to merge runs across slice boundaries and offset the version numbers.
    """
    df = observations.filter("asin IS NOT NULL").select("asin", "seq", "salesrank")
    runs = _runs_in_slices(ordered_slices(df, ["asin", "seq"]))
    return (
        runs.join(_slice_context(runs), ["asin", "slice"])
        .filter("run_no > continues")
        .selectExpr(
            "asin",
            "versions_before + run_no - continues AS version_no",
            "salesrank",
            "seq AS from_seq",
            "coalesce(next_seq, next_version.seq) AS to_seq",
            """coalesce(rows_before + next_row_no, next_version.row_no, all_rows + 1)
               - rows_before - row_no AS sightings""",
        )
    )


def _runs_in_slices(slices: DataFrame) -> DataFrame:
    """Return each run's first row per slice, with row and run numbers and the next run's start."""
    return (
        slices.selectExpr(
            "*",
            f"row_number() OVER ({_WITHIN_SLICE_WINDOW}) AS row_no",
            f"lag(salesrank) OVER ({_WITHIN_SLICE_WINDOW}) AS previous_rank",
            "count(*) OVER (PARTITION BY asin, slice) AS slice_rows",
        )
        .filter("row_no = 1 OR salesrank IS DISTINCT FROM previous_rank")
        .selectExpr(
            "*",
            f"row_number() OVER ({_WITHIN_SLICE_WINDOW}) AS run_no",
            f"lead(seq) OVER ({_WITHIN_SLICE_WINDOW}) AS next_seq",
            f"lead(row_no) OVER ({_WITHIN_SLICE_WINDOW}) AS next_row_no",
        )
    )


def _slice_context(runs: DataFrame) -> DataFrame:
    """Compute row and version offsets and the next version's start for each ASIN and slice.

    ``continues`` is 1 if the slice's first run extends the previous slice's last run, else 0.
    """
    return (
        runs.groupBy("asin", "slice")
        .agg(
            expr("max(slice_rows) AS slice_rows"),
            expr("count(*) AS runs"),
            expr("min_by(salesrank, seq) AS first_rank"),
            expr("max_by(salesrank, seq) AS last_rank"),
            expr("min(seq) AS first_seq"),
            expr("min(next_seq) AS second_seq"),
            expr("min(next_row_no) AS second_row_no"),
        )
        .selectExpr(
            "*",
            f"""int(row_number() OVER ({_ACROSS_SLICES_WINDOW}) > 1
                    AND first_rank <=> lag(last_rank) OVER ({_ACROSS_SLICES_WINDOW})) AS continues""",
            f"sum(slice_rows) OVER ({_ACROSS_SLICES_WINDOW}) - slice_rows AS rows_before",
            "sum(slice_rows) OVER (PARTITION BY asin) AS all_rows",
        )
        .selectExpr(
            "*",
            """CASE WHEN continues = 0 THEN struct(first_seq AS seq, rows_before + 1 AS row_no)
                    WHEN runs > 1
                    THEN struct(second_seq AS seq, rows_before + second_row_no AS row_no)
               END AS first_version""",
        )
        .selectExpr(
            "asin",
            "slice",
            "continues",
            "rows_before",
            "all_rows",
            f"sum(runs - continues) OVER ({_ACROSS_SLICES_WINDOW}) - (runs - continues) AS versions_before",
            f"lead(first_version) IGNORE NULLS OVER ({_ACROSS_SLICES_WINDOW}) AS next_version",
        )
    )
