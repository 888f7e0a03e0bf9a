"""Load results computed in plain DuckDB SQL."""

from shelfscope.queries.dumps_sql import PARSED_DUMP
from shelfscope.queries.merges_sql import SEQUENTIAL_INSERT
from shelfscope.queries.reports_sql import ALL_REPORTS


def _build_load_sql(incremental: bool, reject_keys: str = "file_name") -> str:
    """Build CTEs for the ``final_`` tables after a load, with categories keyed by name."""
    existing_rows_filter = f"WHERE {incremental}"
    errors_anti_join = f"ANTI JOIN faults USING ({reject_keys})"
    return f"""
WITH RECURSIVE {PARSED_DUMP},
sound_records AS (
    SELECT row_number() OVER (ORDER BY file_name, record_no) AS arrival, * EXCLUDE (asins)
    FROM filled_records {errors_anti_join}
),
sound_tags AS (FROM dump_tags {errors_anti_join}),
sound_links AS (FROM dump_links {errors_anti_join}),
sound_reviews AS (FROM dump_reviews {errors_anti_join}),
claims AS (
    FROM sound_records
    WHERE product_id NOT IN (SELECT product_id FROM products {existing_rows_filter})
      AND asin NOT IN (SELECT asin FROM products {existing_rows_filter})
),
{SEQUENTIAL_INSERT},
final_products AS (
    SELECT asin, product_id, title, product_group, salesrank, false AS is_new FROM products {existing_rows_filter}
    UNION ALL SELECT asin, product_id, title, product_group, salesrank::INT, true FROM winners
),
known AS (SELECT asin FROM final_products),
placed_tags AS (FROM sound_tags WHERE asin IN (FROM known)),
placed_links AS (FROM sound_links WHERE asin IN (FROM known) AND similar_asin IN (FROM known)),
placed_reviews AS (
    SELECT * REPLACE (rating::INT AS rating, votes::INT AS votes, helpful::INT AS helpful)
    FROM sound_reviews WHERE asin IN (FROM known)
),
stored_tags AS (
    SELECT asin, category_name FROM product_categories JOIN categories USING (category_id) {existing_rows_filter}
),
stored_links AS (FROM similar_products {existing_rows_filter}),
final_tags AS (
    FROM stored_tags UNION ALL (SELECT asin, category_name FROM placed_tags EXCEPT FROM stored_tags)
),
final_links AS (
    FROM stored_links
    UNION ALL (SELECT asin, similar_asin FROM placed_links EXCEPT FROM stored_links)
),
final_reviews AS (
    SELECT asin, customer_id, review_date, rating, votes, helpful FROM reviews {existing_rows_filter}
    UNION ALL SELECT asin, customer_id, review_date, rating, votes, helpful FROM placed_reviews
),
holdings AS (
    SELECT p.* EXCLUDE (is_new),
           (SELECT count(*) FROM final_tags t WHERE t.asin = p.asin) AS tag_count,
           (SELECT count(*) FROM final_links l WHERE l.asin = p.asin) AS link_count,
           totals.*, is_new
    FROM final_products p, LATERAL (
        SELECT count(*) AS review_count, count(DISTINCT customer_id) AS reviewer_count,
               coalesce(sum(rating), 0)::BIGINT AS rating_sum,
               coalesce(sum(helpful), 0)::BIGINT AS helpful_sum
        FROM final_reviews r WHERE r.asin = p.asin) totals
)
"""


INITIAL_LOAD = _build_load_sql(False)

INCREMENTAL_LOAD = _build_load_sql(True)

INCREMENTAL_LOAD_OF_VALID_RECORDS = _build_load_sql(True, "file_name, record_no")

PRODUCT_SUMMARY_AFTER_INITIAL_LOAD = (
    f"{INITIAL_LOAD} SELECT * EXCLUDE (is_new) FROM holdings"
)

PRODUCT_SUMMARY_AFTER_INCREMENTAL_LOAD = f"{INCREMENTAL_LOAD} SELECT * FROM holdings"

DATABASE_AFTER_INCREMENTAL_LOAD = f"""
{INCREMENTAL_LOAD}
SELECT asin, product_id, title, product_group, salesrank, is_new,
       (SELECT coalesce(list(DISTINCT category_name ORDER BY category_name), [])
        FROM final_tags t WHERE t.asin = h.asin) AS tags,
       (SELECT count(DISTINCT similar_asin) FROM final_links l WHERE l.asin = h.asin) AS link_count,
       review_count, reviewer_count
FROM holdings h
"""

LOADED_REVIEWS = f"""
{INITIAL_LOAD}
SELECT row_number() OVER (ORDER BY file_name, line_no) AS review_id,
       asin, customer_id, review_date, review_time, rating, votes, helpful
FROM placed_reviews
"""

RECORD_OUTCOMES = f"""
{_build_load_sql(False, "file_name, record_no")}
SELECT file_name, record_no,
       CASE WHEN s.arrival IS NULL THEN 'quarantined'
            WHEN s.arrival IN (SELECT arrival FROM winners) THEN 'inserted'
            ELSE 'skipped' END AS outcome,
       count(placed_reviews.line_no) AS reviews_stored
FROM records
LEFT JOIN sound_records s USING (file_name, record_no)
LEFT JOIN placed_reviews USING (file_name, record_no)
GROUP BY ALL
"""

# Per-table queries for the parsed rows, the submitted rows and the rows stored after the load.
_STAGES = {
    "products": ("FROM sound_records", "FROM sound_records", "FROM final_products"),
    "categories": (
        "SELECT DISTINCT category_name FROM sound_tags",
        "SELECT DISTINCT category_name FROM sound_tags",
        "SELECT category_name FROM sound_tags UNION SELECT category_name FROM categories",
    ),
    "product_categories": (
        "SELECT DISTINCT file_name, record_no, category_name FROM sound_tags",
        "SELECT DISTINCT file_name, record_no, category_name FROM placed_tags",
        "FROM final_tags",
    ),
    "customers": (
        "SELECT DISTINCT customer_id FROM sound_reviews",
        "SELECT DISTINCT customer_id FROM placed_reviews",
        "SELECT customer_id FROM placed_reviews UNION FROM customers",
    ),
    "reviews": ("FROM sound_reviews", "FROM placed_reviews", "FROM final_reviews"),
    "similar_products": ("FROM sound_links", "FROM placed_links", "FROM final_links"),
}

LOAD_SUMMARY = INCREMENTAL_LOAD + " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM ({parsed_sql})) AS parsed,
       (SELECT count(*) FROM ({submitted_sql})) AS submitted,
       count(*) - (SELECT count(*) FROM {table}) AS inserted, count(*) AS stored
FROM ({stored_sql})
""" for table, (parsed_sql, submitted_sql, stored_sql) in _STAGES.items())

REPORTS_AFTER_INITIAL_LOAD = f"""
{INITIAL_LOAD}
SELECT * FROM (
    WITH products AS (FROM final_products),
         reviews AS (FROM final_reviews),
         similar_products AS (FROM final_links),
         product_categories AS (SELECT asin, category_name AS category_id FROM final_tags),
         categories AS (SELECT DISTINCT category_name AS category_id, category_name FROM final_tags)
    {ALL_REPORTS}
)
"""
