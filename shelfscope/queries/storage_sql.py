"""Expected results of export and database round trips, in plain DuckDB SQL."""

from shelfscope.queries.merges_sql import APPENDED_REVIEWS
from shelfscope.queries.workspace import DEFAULT_ASIN
from shelfscope.schema import STORE_TABLES

PRODUCT_RANKS = "SELECT asin, product_group, salesrank FROM products"

REVIEWS_OF_ONE_PRODUCT = (
    f"SELECT * FROM ({APPENDED_REVIEWS}) WHERE asin = '{DEFAULT_ASIN}'"
)

ALL_PRODUCTS = "SELECT * FROM products"

ALL_LINKS = "SELECT DISTINCT * FROM similar_products"

REVIEWS_WITH_TITLES = """
SELECT review_id, asin, customer_id, review_date, rating, votes, helpful, title, salesrank
FROM reviews JOIN products USING (asin)
"""

COLUMN_COUNTS = " UNION ALL ".join(f"""
SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count({column}) AS filled_count, count(DISTINCT {column}) AS distinct_count
FROM (SELECT DISTINCT * FROM {table.name})
""" for table in STORE_TABLES for column in table.columns)
