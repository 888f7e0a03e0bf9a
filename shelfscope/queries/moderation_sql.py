"""Review rings and moderation outcomes in plain DuckDB SQL, pairing all co-reviewing accounts."""

from shelfscope.schema import GUEST_CUSTOMER

_RINGS = f"""
acts AS (
    SELECT DISTINCT asin, customer_id, review_date, rating
    FROM (FROM reviews UNION ALL BY NAME FROM queued_reviews)
    WHERE rating IN (1, 5) AND customer_id <> '{GUEST_CUSTOMER}'
),
links AS (
    SELECT a.customer_id, b.customer_id AS other_id FROM acts a JOIN acts b USING (asin, rating)
    WHERE a.customer_id <> b.customer_id AND abs(a.review_date - b.review_date) <= 7
    GROUP BY ALL HAVING count(DISTINCT asin) >= 3
),
reached(customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM links
    UNION SELECT r.customer_id, l.other_id FROM reached r JOIN links l ON l.customer_id = r.other_id
),
rings AS (
    SELECT customer_id, min(other_id) AS ring_id FROM reached GROUP BY ALL HAVING count(*) >= 3
)
"""

RING_ACCOUNTS = f"WITH RECURSIVE {_RINGS} FROM rings"

QUEUE_OUTCOMES = f"""
WITH RECURSIVE {_RINGS},
stored AS (SELECT DISTINCT asin, customer_id, review_date, rating, true AS is_stored FROM reviews),
judged AS (
    SELECT queue_id, asin, customer_id, review_date, rating, ring_id,
           CASE WHEN (review_date IS NOT NULL AND rating BETWEEN 1 AND 5
                      AND length(customer_id) <= 70
                      AND asin IN (SELECT asin FROM products)) IS NOT TRUE THEN 'invalid'
                WHEN is_stored OR queue_id > min(queue_id) OVER same THEN 'repeat'
                WHEN ring_id IS NOT NULL THEN 'held' ELSE 'published' END AS outcome
    FROM queued_reviews
    LEFT JOIN stored USING (asin, customer_id, review_date, rating)
    LEFT JOIN rings USING (customer_id)
    WINDOW same AS (PARTITION BY asin, customer_id, review_date, rating)
)
SELECT * EXCLUDE (ring_id), if(outcome = 'held', ring_id, NULL) AS ring_id,
       if(outcome = 'published', row_number() OVER (PARTITION BY outcome ORDER BY queue_id), NULL)
           + (SELECT coalesce(max(review_id), 0) FROM reviews) AS review_id
FROM judged
"""
