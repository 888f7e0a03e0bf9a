"""The standard reports in plain DuckDB SQL, with joins applied before aggregation."""

from shelfscope.queries.workspace import DEFAULT_ASIN

_PRODUCT_REVIEWS = (
    f"FROM reviews JOIN products USING (asin) WHERE asin = '{DEFAULT_ASIN}'"
)

HELPFUL_REVIEWS = f"""
SELECT DISTINCT review_date, customer_id, rating, votes, helpful
FROM (SELECT *, unnest([1, -1]) AS direction {_PRODUCT_REVIEWS})
QUALIFY row_number() OVER (
    PARTITION BY direction
    ORDER BY helpful DESC, rating * direction, review_date, customer_id, votes) <= 5
"""

BETTER_SIMILAR = f"""
SELECT asin, title, salesrank
FROM products
WHERE asin IN (SELECT similar_asin FROM similar_products WHERE asin = '{DEFAULT_ASIN}')
  AND salesrank < (SELECT salesrank FROM products WHERE asin = '{DEFAULT_ASIN}')
ORDER BY salesrank, asin LIMIT 20
"""

DAILY_RATING = f"""
SELECT review_date, sum(rating) / count(*) AS avg_rating {_PRODUCT_REVIEWS}
GROUP BY ALL ORDER BY review_date
"""

TOP_SELLERS = """
SELECT product_group, asin, title, salesrank
FROM products WHERE salesrank IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_group ORDER BY salesrank, asin) <= 10
ORDER BY product_group, salesrank, asin
"""

HELPFUL_PRODUCTS = """
SELECT asin, title, sum(helpful) / count(*) AS avg_helpful
FROM reviews JOIN products USING (asin)
GROUP BY ALL ORDER BY avg_helpful DESC, asin LIMIT 10
"""

HELPFUL_CATEGORIES = """
SELECT category_name, sum(helpful) / count(*) AS avg_helpful
FROM reviews JOIN product_categories USING (asin) JOIN categories USING (category_id)
GROUP BY ALL ORDER BY avg_helpful DESC, category_name LIMIT 5
"""

TOP_REVIEWERS = """
SELECT product_group, customer_id, count(*) AS review_count
FROM reviews JOIN products USING (asin)
GROUP BY ALL ORDER BY product_group, review_count DESC, customer_id LIMIT 10
"""

CATALOGUE_REPORTS = f"""
SELECT 'q4_top_sellers' AS report, * FROM ({TOP_SELLERS})
UNION ALL BY NAME SELECT 'q5_helpful_products' AS report, * FROM ({HELPFUL_PRODUCTS})
UNION ALL BY NAME SELECT 'q6_helpful_categories' AS report, * FROM ({HELPFUL_CATEGORIES})
UNION ALL BY NAME SELECT 'q7_top_reviewers' AS report, * FROM ({TOP_REVIEWERS})
"""

ALL_REPORTS = f"""
SELECT 'q1_helpful_reviews' AS report, * FROM ({HELPFUL_REVIEWS})
UNION ALL BY NAME SELECT 'q2_better_similar' AS report, * FROM ({BETTER_SIMILAR})
UNION ALL BY NAME SELECT 'q3_daily_rating' AS report, * FROM ({DAILY_RATING})
UNION ALL BY NAME {CATALOGUE_REPORTS}
"""

RATING_BREAKDOWN = """
SELECT rating, count(*) AS review_count, count(DISTINCT asin) AS product_count,
       sum(helpful)::BIGINT AS helpful_sum
FROM reviews JOIN products USING (asin)
WHERE product_group = 'Book' AND review_date >= DATE '2020-01-01'
GROUP BY rating
"""
