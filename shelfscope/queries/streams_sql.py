"""Expected final results of the streaming jobs, as batch queries in plain DuckDB SQL."""

from shelfscope.schema import REVIEW_FIELDS

_FIELDS = ", ".join(REVIEW_FIELDS)
_IS_COMPLETE = " AND ".join(f"{field} IS NOT NULL" for field in REVIEW_FIELDS)

REVIEW_OUTCOMES = f"""
SELECT seq,
       CASE WHEN NOT ({_IS_COMPLETE}) THEN 'missing_value'
            WHEN rating NOT BETWEEN 1 AND 5 THEN 'bad_rating'
            WHEN length(asin) > 10 OR length(customer_id) > 70 OR try_cast(votes AS INT) IS NULL
                 OR try_cast(helpful AS INT) IS NULL THEN 'too_wide'
            WHEN asin NOT IN (SELECT asin FROM products) THEN 'unknown_product'
            ELSE 'accepted' END AS outcome,
       {_FIELDS}
FROM staged_reviews
"""

UNSEEN_REVIEWS = f"""
SELECT {_FIELDS} FROM staged_reviews WHERE {_IS_COMPLETE} EXCEPT SELECT {_FIELDS} FROM reviews
"""

DAILY_RATINGS = """
SELECT asin, review_date, count(*) AS review_count, avg(rating) AS avg_rating
FROM staged_reviews
WHERE asin IS NOT NULL AND review_date IS NOT NULL AND rating BETWEEN 1 AND 5 GROUP BY ALL
"""

CATEGORY_HELPFULNESS = """
SELECT category_name, count(*) AS review_count, avg(helpful) AS avg_helpful
FROM reviews JOIN product_categories USING (asin) JOIN categories USING (category_id) GROUP BY ALL
"""

CURRENT_TOP_SELLERS = """
WITH versions AS (
    SELECT seq, asin, product_group, salesrank FROM staged_products WHERE asin IS NOT NULL
    UNION ALL SELECT NULL, asin, product_group, salesrank FROM products
),
latest AS (
    SELECT asin, coalesce(nullif(product_group, ''), 'Sem Grupo') AS product_group, salesrank
    FROM versions QUALIFY row_number() OVER (PARTITION BY asin ORDER BY seq DESC NULLS LAST) = 1
)
SELECT product_group,
       row_number() OVER (PARTITION BY product_group ORDER BY salesrank, asin)::INT AS place,
       asin, salesrank
FROM latest WHERE salesrank IS NOT NULL QUALIFY place <= 10
"""

CURRENT_TOP_REVIEWERS = """
SELECT product_group,
       row_number() OVER (PARTITION BY product_group
                          ORDER BY count(*) DESC, customer_id)::INT AS place,
       customer_id, count(*) AS review_count
FROM staged_reviews JOIN products USING (asin) WHERE customer_id IS NOT NULL
GROUP BY product_group, customer_id QUALIFY place <= 10
"""

TRENDING_PRODUCTS = """
WITH windowed AS (
    SELECT received_at::DATE - unnest(range(7))::INT AS window_start, asin, rating
    FROM staged_reviews WHERE asin IS NOT NULL AND rating BETWEEN 1 AND 5
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, asin)::INT AS place,
       asin, count(*) AS review_count, avg(rating) AS avg_rating
FROM windowed GROUP BY window_start, asin QUALIFY place <= 10
"""
