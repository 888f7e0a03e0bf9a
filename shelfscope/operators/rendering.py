"""Serialize the store back to the dump format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, count, expr, lit

from shelfscope.functions.text import replace_line_breaks
from shelfscope.plans.compose import union_all
from shelfscope.plans.concatenation import PIECE_ROWS, concat_ordered
from shelfscope.plans.joins import lookup
from shelfscope.sources.tables import Tables

CHUNK_ORDER = ("section", "piece")


def render_record_chunks(tables: Tables, chunk_size: int = PIECE_ROWS) -> DataFrame:
    """Render product records as chunks of whole lines: ``asin``, ``section``, ``piece``, ``text``.

    A chunk holds at most ``chunk_size`` reviews, so heavily reviewed products render in parallel.
    """
    sections = (
        _render_headers(tables),
        _tags(tables),
        _reviews(tables["reviews"], chunk_size),
    )
    return union_all(
        df.withColumn("section", lit(index)) for index, df in enumerate(sections)
    )


def assemble_records(chunks: DataFrame) -> DataFrame:
    """Concatenate the output of :func:`render_record_chunks` into ``(asin, record_text)`` rows."""
    record = concat_ordered("text", CHUNK_ORDER, "\n")
    return chunks.groupBy("asin").agg(record.alias("record_text"))


def _render_headers(tables: Tables) -> DataFrame:
    similar_asins = concat_ordered("similar_asin", [], " ").alias("listed")
    link_lists = (
        tables["similar_products"]
        .groupBy("asin")
        .agg(count("*").alias("links"), similar_asins)
    )
    line_exprs = [
        "'Id: ' || product_id",
        "'ASIN: ' || asin",
        "'title: ' || title",
        "'group: ' || product_group",
        "'salesrank: ' || salesrank",
        "'similar: ' || coalesce(links || ' ' || listed, '0')",
    ]
    header = concat_ws(
        "\n", *(replace_line_breaks(expr(line_expr)) for line_expr in line_exprs)
    )
    return (
        tables["products"]
        .join(link_lists, "asin", "left")
        .select("asin", header.alias("text"))
    )


def _tags(tables: Tables) -> DataFrame:
    tags = lookup(tables["product_categories"], tables["categories"], "category_id")
    lines = tags.withColumn("text", replace_line_breaks(expr("'|' || category_name")))
    return lines.groupBy("asin").agg(
        concat_ordered("text", ["category_name"], "\n").alias("text")
    )


def _reviews(reviews: DataFrame, chunk_size: int) -> DataFrame:
    line_expr = """concat(lpad(string(year(review_date)), 4, '0'), '-', month(review_date), '-',
                     day(review_date), ' customer: ', customer_id, ' rating: ', rating,
                     ' votes: ', votes, ' helpful: ', helpful)"""
    return (
        reviews.withColumn("text", replace_line_breaks(expr(line_expr)))
        .groupBy("asin", expr(f"review_id div {chunk_size} AS piece"))
        .agg(concat_ordered("text", ["review_id"], "\n").alias("text"))
    )
