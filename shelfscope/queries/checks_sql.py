"""Reference DuckDB SQL for the data quality checks on staged rows."""

from shelfscope.schema import REVIEW_FIELDS

MISSING_VALUES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, seq, '{column}' AS column_name "
    f"FROM {table} WHERE {column} IS NULL"
    for table, columns in (
        ("staged_products", ("product_id", "asin")),
        ("staged_reviews", REVIEW_FIELDS),
    )
    for column in columns
)

DUPLICATE_KEYS = """
WITH occurrences(key_name, first_value, second_value, is_stored) AS (
    SELECT 'product_id', product_id::TEXT, '', true FROM products
    UNION ALL SELECT 'product_id', product_id::TEXT, '', false FROM staged_products
    UNION ALL SELECT 'asin', asin, '', true FROM products
    UNION ALL SELECT 'asin', asin, '', false FROM staged_products
    UNION ALL SELECT 'tag', asin, category_name, true
              FROM product_categories JOIN categories USING (category_id)
    UNION ALL SELECT 'tag', asin, unnest(category_tags), false FROM staged_products
    UNION ALL SELECT 'link', asin, similar_asin, true FROM similar_products
    UNION ALL SELECT 'link', asin, unnest(similar_asins), false FROM staged_products
)
SELECT key_name, first_value, second_value, count(*) FILTER (is_stored) AS stored_count,
       count(*) FILTER (NOT is_stored) AS staged_count
FROM occurrences WHERE first_value IS NOT NULL AND second_value IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

FOREIGN_KEY_VIOLATIONS = """
WITH mentions(rule, missing_key, seq) AS (
    SELECT 'review_product', asin, seq FROM staged_reviews
    UNION ALL SELECT 'review_customer', customer_id, seq FROM staged_reviews
    UNION ALL SELECT 'link_target', unnest(similar_asins), seq FROM staged_products
    UNION ALL SELECT 'tag_category', unnest(category_tags), seq FROM staged_products
),
parents(rule, missing_key) AS (
    SELECT unnest(['review_product', 'link_target']), asin FROM products
    UNION ALL SELECT unnest(['review_product', 'link_target']), asin FROM staged_products
    UNION ALL SELECT 'review_customer', customer_id FROM customers
    UNION ALL SELECT 'tag_category', category_name FROM categories
)
SELECT rule, missing_key, count(*) AS reference_count, min(seq) AS first_seq
FROM mentions ANTI JOIN parents USING (rule, missing_key)
WHERE missing_key IS NOT NULL GROUP BY ALL
"""

OUT_OF_RANGE_RATINGS = """
SELECT seq, asin, customer_id, rating FROM staged_reviews WHERE rating < 1 OR rating > 5
"""

OVERSIZED_VALUES = """
WITH cells(table_name, seq, column_name, measured, highest) AS (
    SELECT 'staged_products', seq, unnest(['asin', 'product_group', 'salesrank']),
           unnest([length(asin), length(product_group), salesrank]), unnest([10, 50, 2147483647])
    FROM staged_products
    UNION ALL
    SELECT 'staged_reviews', seq, unnest(['asin', 'customer_id', 'votes', 'helpful']),
           unnest([length(asin), length(customer_id), votes, helpful]),
           unnest([10, 70, 2147483647, 2147483647])
    FROM staged_reviews
)
SELECT * EXCLUDE (highest) FROM cells WHERE measured > highest OR measured < -2147483648
"""

VIOLATION_COUNTS = f"""
WITH violations(table_name, rule) AS (
    SELECT table_name, 'not_null' FROM ({MISSING_VALUES})
    UNION ALL SELECT table_name, 'width' FROM ({OVERSIZED_VALUES})
    UNION ALL SELECT 'staged_reviews', 'rating_range' FROM ({OUT_OF_RANGE_RATINGS})
    UNION ALL SELECT if(rule LIKE 'review%', 'staged_reviews', 'staged_products'), rule
              FROM ({FOREIGN_KEY_VIOLATIONS})
    UNION ALL SELECT CASE key_name WHEN 'tag' THEN 'product_categories'
                                   WHEN 'link' THEN 'similar_products' ELSE 'products' END, key_name
              FROM ({DUPLICATE_KEYS})
)
SELECT table_name, rule, count(*) AS violations FROM violations GROUP BY ALL
"""
