"""Merges, deletes and deduplication in plain DuckDB SQL."""

# Insert ``claims(arrival, product_id, asin, ...)`` row by row into ``winners``, skipping conflicts.
SEQUENTIAL_INSERT = """
contested AS (
    SELECT *, row_number() OVER (ORDER BY arrival) AS turn
    FROM (FROM claims QUALIFY count(*) OVER (PARTITION BY product_id) > 1
                           OR count(*) OVER (PARTITION BY asin) > 1)
),
walk(turn, arrival, won, ids, asins) AS (
    SELECT 0::BIGINT, NULL::BIGINT, true, []::BIGINT[], []::TEXT[]
    UNION ALL
    SELECT c.turn, c.arrival,
           NOT (list_contains(w.ids, c.product_id) OR list_contains(w.asins, c.asin)) AS is_free,
           if(is_free, list_append(w.ids, c.product_id), w.ids),
           if(is_free, list_append(w.asins, c.asin), w.asins)
    FROM walk w JOIN contested c ON c.turn = w.turn + 1
),
winners AS (FROM claims WHERE arrival NOT IN (SELECT arrival FROM walk WHERE NOT won))
"""

_IN_INT32_RANGE = "BETWEEN -2147483648 AND 2147483647"

_VALID_PRODUCTS = f"""
usable AS (
    SELECT * REPLACE (coalesce(nullif(title, ''), 'Sem Nome') AS title,
                      coalesce(nullif(product_group, ''), 'Sem Grupo') AS product_group,
                      salesrank::INT AS salesrank)
    FROM staged_products
    WHERE product_id IS NOT NULL AND length(asin) <= 10
      AND coalesce(length(product_group), 0) <= 50 AND coalesce(salesrank, 0) {_IN_INT32_RANGE}
)
"""

_MERGED = f"""
{_VALID_PRODUCTS},
claims AS (
    SELECT seq AS arrival, * FROM usable
    WHERE product_id NOT IN (SELECT product_id FROM products)
      AND asin NOT IN (SELECT asin FROM products)
),
{SEQUENTIAL_INSERT},
merged AS (
    SELECT asin, product_id, title, product_group, salesrank, NULL::BIGINT source_seq FROM products
    UNION ALL SELECT asin, product_id, title, product_group, salesrank, seq FROM winners
)
"""

VALID_REVIEWS = f"""
valid AS (
    SELECT * REPLACE (votes::INT AS votes, helpful::INT AS helpful) FROM staged_reviews
    WHERE review_date IS NOT NULL AND rating BETWEEN 1 AND 5 AND length(customer_id) <= 70
      AND votes {_IN_INT32_RANGE} AND helpful {_IN_INT32_RANGE} AND asin IN (SELECT asin FROM products)
)
"""

MERGED_PRODUCTS = f"WITH RECURSIVE {_MERGED} SELECT * FROM merged"

EXTENDED_CATEGORIES = """
WITH names AS (
    SELECT unnest(category_tags) AS category_name FROM staged_products
    EXCEPT SELECT category_name FROM categories
)
SELECT category_name, category_id AS stored_id, category_id FROM categories
UNION ALL
SELECT category_name, NULL, row_number() OVER (ORDER BY category_name)
                            + (SELECT coalesce(max(category_id), 0) FROM categories)
FROM names WHERE category_name <> ''
"""

EXTENDED_TAGS = f"""
WITH RECURSIVE {_MERGED},
offered AS (SELECT asin, unnest(category_tags) AS category_name FROM usable),
pairs AS (
    SELECT asin, category_name, false AS is_new
    FROM product_categories JOIN categories USING (category_id)
    UNION ALL
    SELECT *, true FROM offered WHERE category_name <> '' AND asin IN (SELECT asin FROM merged)
)
SELECT asin, category_name, bool_and(is_new) AS is_new FROM pairs GROUP BY ALL
"""

EXTENDED_LINKS = f"""
WITH RECURSIVE {_MERGED},
offered AS (SELECT asin, unnest(similar_asins) AS similar_asin FROM usable),
links AS (
    SELECT asin, similar_asin, false AS is_new FROM similar_products
    UNION ALL
    SELECT *, true FROM offered
    WHERE asin IN (SELECT asin FROM merged) AND similar_asin IN (SELECT asin FROM merged)
)
SELECT asin, similar_asin, bool_and(is_new) AS is_new FROM links GROUP BY ALL
"""

EXTENDED_CUSTOMERS = f"""
WITH {VALID_REVIEWS}
SELECT customer_id, false AS is_new FROM customers
UNION SELECT customer_id, true FROM valid WHERE customer_id NOT IN (FROM customers)
"""

_NEXT_ID = "row_number() OVER (ORDER BY seq) + (SELECT coalesce(max(review_id), 0) FROM reviews)"

NEXT_REVIEW_IDS = f"WITH {VALID_REVIEWS} SELECT seq, {_NEXT_ID} AS review_id FROM valid"

APPENDED_REVIEWS = f"""
WITH {VALID_REVIEWS}
SELECT * FROM reviews
UNION ALL
SELECT {_NEXT_ID}, asin, customer_id, review_date, '00:00:00', rating, votes, helpful FROM valid
"""

UPSERTED_REVIEWS = f"""
WITH {VALID_REVIEWS},
latest AS (
    FROM valid QUALIFY seq = max(seq) OVER (PARTITION BY asin, customer_id, review_date, rating)
)
SELECT review_id AS stored_id, asin, customer_id, review_date, rating,
       coalesce(l.votes, r.votes) AS votes, coalesce(l.helpful, r.helpful) AS helpful,
       CASE WHEN review_id IS NULL THEN 'inserted'
            WHEN l.votes <> r.votes OR l.helpful <> r.helpful THEN 'updated'
            ELSE 'kept' END AS action
FROM reviews r FULL JOIN latest l USING (asin, customer_id, review_date, rating)
"""

UPSERTED_PRODUCTS = f"""
WITH {_VALID_PRODUCTS},
latest AS (FROM usable QUALIFY seq = max(seq) OVER (PARTITION BY asin))
SELECT asin, product_id, title, product_group, salesrank, 'kept' AS action
FROM products ANTI JOIN latest USING (asin)
UNION ALL
SELECT asin, p.product_id, l.title, l.product_group, l.salesrank,
       if(l.title = p.title AND l.product_group = p.product_group
          AND l.salesrank IS NOT DISTINCT FROM p.salesrank, 'kept', 'updated')
FROM products p JOIN latest l USING (asin)
UNION ALL
SELECT asin, product_id, title, product_group, salesrank, 'inserted'
FROM latest ANTI JOIN products USING (asin)
WHERE product_id NOT IN (SELECT product_id FROM products)
QUALIFY seq = min(seq) OVER (PARTITION BY product_id)
"""

RANK_HISTORY = """
WITH marked AS (
    SELECT asin, seq, salesrank,
           row_number() OVER in_order = 1
           OR salesrank IS DISTINCT FROM lag(salesrank) OVER in_order AS starts
    FROM staged_products WHERE asin IS NOT NULL
    WINDOW in_order AS (PARTITION BY asin ORDER BY seq)
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY asin ORDER BY seq) AS version_no
    FROM marked
)
SELECT asin, version_no, salesrank, min(seq) AS from_seq,
       lead(min(seq)) OVER (PARTITION BY asin ORDER BY version_no) AS to_seq, count(*) AS sightings
FROM numbered GROUP BY asin, version_no, salesrank
"""


def _delete_keys_sql(entity: str) -> str:
    return f"(SELECT entity_key FROM delete_requests WHERE entity = '{entity}')"


DELETION_COUNTS = f"""
WITH marked(table_name, goes) AS (
    SELECT 'products', asin IN {_delete_keys_sql("product")} FROM products
    UNION ALL SELECT 'categories', category_name IN {_delete_keys_sql("category")} FROM categories
    UNION ALL SELECT 'customers', customer_id IN {_delete_keys_sql("customer")} FROM customers
    UNION ALL SELECT 'product_categories',
                     asin IN {_delete_keys_sql("product")} OR category_name IN {_delete_keys_sql("category")}
              FROM product_categories JOIN categories USING (category_id)
    UNION ALL SELECT 'reviews',
                     asin IN {_delete_keys_sql("product")} OR customer_id IN {_delete_keys_sql("customer")}
              FROM reviews
    UNION ALL SELECT 'similar_products',
                     asin IN {_delete_keys_sql("product")} OR similar_asin IN {_delete_keys_sql("product")}
              FROM similar_products
)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (goes) AS rows_deleted,
       count(*) FILTER (goes IS NOT TRUE) AS rows_after
FROM marked GROUP BY ALL
"""

DEDUPLICATED_REVIEWS = """
SELECT *, count(*) OVER same AS copies FROM reviews
WINDOW same AS (PARTITION BY asin, customer_id, review_date, rating, votes, helpful)
QUALIFY review_id = min(review_id) OVER same
"""

SKIPPED_PRODUCTS = f"""
WITH RECURSIVE {_MERGED}
SELECT s.seq, s.product_id, s.asin, i.asin AS id_held_by, a.product_id AS asin_held_by,
       CASE WHEN i.asin = a.asin THEN 'known_product' WHEN i.asin <> a.asin THEN 'both_taken'
            WHEN a.asin IS NULL THEN 'id_taken' ELSE 'asin_taken' END AS conflict
FROM usable s
LEFT JOIN merged i ON i.product_id = s.product_id AND coalesce(i.source_seq < s.seq, true)
LEFT JOIN merged a ON a.asin = s.asin AND coalesce(a.source_seq < s.seq, true)
ANTI JOIN merged own ON own.source_seq = s.seq
"""
