"""Reference DuckDB SQL for the catalogue-wide queries; pairs use brute-force self-joins."""

from shelfscope.schema import GUEST_CUSTOMER

HELPFUL_REVIEWS_PER_PRODUCT = """
SELECT DISTINCT asin, review_date, customer_id, rating, votes, helpful
FROM (SELECT *, unnest([1, -1]) AS direction FROM reviews)
QUALIFY row_number() OVER (
    PARTITION BY asin, direction
    ORDER BY helpful DESC, rating * direction, review_date, customer_id, votes) <= 5
"""

POSITIVE_AND_NEGATIVE_REVIEWS = """
SELECT asin, if(rating >= 4, 'positive', 'negative') AS side,
       row_number() OVER (PARTITION BY asin, rating >= 4
                          ORDER BY helpful DESC, rating IN (2, 4), review_id)::INT AS place,
       review_id, review_date, customer_id, rating, votes, helpful
FROM reviews WHERE rating <> 3 QUALIFY place <= 5
"""

BETTER_SIMILAR_PER_PRODUCT = """
SELECT l.asin,
       row_number() OVER (PARTITION BY l.asin ORDER BY t.salesrank, t.asin)::INT AS place,
       similar_asin, t.title AS similar_title, t.salesrank AS similar_salesrank
FROM similar_products l JOIN products s ON s.asin = l.asin JOIN products t ON t.asin = similar_asin
WHERE t.salesrank < s.salesrank QUALIFY place <= 20
"""

HELPFUL_POSITIVE_PRODUCTS = """
SELECT asin, title, count(*) AS review_count, sum(helpful) / count(*) AS avg_helpful
FROM reviews JOIN products USING (asin) WHERE rating >= 4
GROUP BY ALL ORDER BY avg_helpful DESC, asin LIMIT 10
"""

HELPFUL_POSITIVE_CATEGORIES = """
WITH means AS (SELECT asin, avg(helpful) AS mean FROM reviews WHERE rating >= 4 GROUP BY asin)
SELECT category_name, count(*) AS product_count, avg(mean) AS avg_helpful
FROM means JOIN product_categories USING (asin) JOIN categories USING (category_id)
GROUP BY ALL ORDER BY round(avg_helpful, 8) DESC, category_name LIMIT 5
"""

TOP_REVIEWERS_PER_GROUP = """
SELECT product_group,
       row_number() OVER (PARTITION BY product_group
                          ORDER BY count(*) DESC, customer_id)::INT AS place,
       customer_id, count(*) AS review_count
FROM reviews JOIN products USING (asin)
GROUP BY product_group, customer_id QUALIFY place <= 10
"""

TOP_SELLERS_PER_CATEGORY = """
SELECT category_name,
       row_number() OVER (PARTITION BY category_name ORDER BY salesrank, asin)::INT AS place,
       asin, title, salesrank
FROM products JOIN product_categories USING (asin) JOIN categories USING (category_id)
WHERE salesrank IS NOT NULL QUALIFY place <= 10
"""

PRODUCT_PROFILES = """
SELECT asin, title, product_group, salesrank, count(review_id) AS review_count,
       count(DISTINCT customer_id) AS reviewer_count,
       [count(*) FILTER (rating = 1), count(*) FILTER (rating = 2), count(*) FILTER (rating = 3),
        count(*) FILTER (rating = 4), count(*) FILTER (rating = 5)] AS rating_counts,
       avg(rating) AS avg_rating, avg(helpful) AS avg_helpful, max(review_date) AS last_review_date,
       (SELECT count(*) FROM product_categories t WHERE t.asin = p.asin) AS tag_count,
       (SELECT count(*) FROM similar_products l WHERE l.asin = p.asin) AS links_out,
       (SELECT count(*) FROM similar_products l WHERE l.similar_asin = p.asin) AS links_in
FROM products p LEFT JOIN reviews USING (asin)
GROUP BY asin, title, product_group, salesrank
"""

CUSTOMER_PROFILES = """
WITH favourites AS (
    SELECT customer_id, product_group AS top_group FROM reviews JOIN products USING (asin)
    GROUP BY customer_id, product_group
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, product_group) = 1
)
SELECT customer_id, count(review_id) AS review_count, count(DISTINCT asin) AS product_count,
       avg(rating) AS avg_rating, sum(helpful) / nullif(sum(votes), 0) AS helpful_share,
       min(review_date) AS first_date, max(review_date) AS last_date,
       any_value(top_group) AS top_group
FROM customers LEFT JOIN reviews USING (customer_id) LEFT JOIN favourites USING (customer_id)
GROUP BY customer_id
"""

CATEGORY_SCORECARD = """
WITH of_products AS (
    SELECT category_name, count(asin) AS product_count, median(salesrank) AS median_salesrank
    FROM categories LEFT JOIN product_categories USING (category_id) LEFT JOIN products USING (asin)
    GROUP BY ALL
),
of_reviews AS (
    SELECT category_name, count(review_id) AS review_count,
           count(DISTINCT customer_id) AS reviewer_count,
           avg(rating) AS avg_rating, avg(helpful) AS avg_helpful
    FROM categories LEFT JOIN product_categories USING (category_id) LEFT JOIN reviews USING (asin)
    GROUP BY ALL
)
SELECT * FROM of_products JOIN of_reviews USING (category_name)
"""

RATING_EVOLUTION = """
SELECT DISTINCT asin, review_date, count(*) OVER that_day AS review_count,
       avg(rating) OVER that_day AS avg_rating,
       avg(rating) OVER (by_date RANGE INTERVAL 29 DAYS PRECEDING) AS avg_rating_30d,
       avg(rating) OVER by_date AS avg_rating_to_date
FROM reviews
WINDOW that_day AS (PARTITION BY asin, review_date),
       by_date AS (PARTITION BY asin ORDER BY review_date)
"""

REVIEW_BURSTS = """
SELECT DISTINCT asin, review_date, count(*) OVER that_day AS review_count,
       count(*) OVER before AS prior_count, avg(rating) OVER that_day AS avg_rating,
       avg(rating) OVER before AS prior_avg_rating
FROM reviews
WINDOW that_day AS (PARTITION BY asin, review_date),
       before AS (PARTITION BY asin ORDER BY review_date
                  RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY review_count >= 5 AND 3 * review_count >= prior_count
"""

RATING_ROLLUP = """
SELECT CASE WHEN product_group IS NULL THEN 'all' WHEN review_year IS NULL THEN 'group'
            WHEN review_month IS NULL THEN 'year' ELSE 'month' END AS level,
       product_group, review_year, review_month, count(*) AS review_count,
       count(DISTINCT customer_id) AS reviewer_count, avg(rating) AS avg_rating
FROM (SELECT *, year(review_date)::INT AS review_year, month(review_date)::INT AS review_month
      FROM reviews JOIN products USING (asin))
GROUP BY ROLLUP (product_group, review_year, review_month) HAVING count(*) > 0
"""

CO_REVIEWED_PRODUCTS = f"""
WITH audiences AS (
    SELECT DISTINCT asin, customer_id FROM reviews WHERE customer_id <> '{GUEST_CUSTOMER}'
)
SELECT a.asin,
       row_number() OVER (PARTITION BY a.asin ORDER BY count(*) DESC, b.asin)::INT AS place,
       b.asin AS other_asin, count(*) AS shared_reviewers,
       EXISTS (FROM similar_products l WHERE l.asin = a.asin AND similar_asin = b.asin) AS is_listed
FROM audiences a JOIN audiences b USING (customer_id) WHERE a.asin <> b.asin
GROUP BY a.asin, b.asin HAVING count(*) >= 2 QUALIFY place <= 5
"""

EDITION_PAIRS = f"""
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY asin) AS size
    FROM (SELECT DISTINCT asin, customer_id, review_date, rating, votes, helpful
          FROM reviews WHERE customer_id <> '{GUEST_CUSTOMER}')
)
SELECT a.asin AS asin_a, b.asin AS asin_b, count(*) AS shared_count,
       a.size AS count_a, b.size AS count_b
FROM contents a JOIN contents b USING (customer_id, review_date, rating, votes, helpful)
WHERE a.asin < b.asin GROUP BY ALL HAVING count(*) >= 3
"""

SHARED_AUDIENCES = """
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY asin) AS size
    FROM (SELECT DISTINCT asin, customer_id FROM reviews) QUALIFY size >= 5
)
SELECT a.asin AS asin_a, b.asin AS asin_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM audiences a JOIN audiences b USING (customer_id) WHERE a.asin < b.asin
GROUP BY a.asin, b.asin, a.size, b.size HAVING similarity >= 0.5
"""
