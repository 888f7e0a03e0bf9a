"""Graph analyses in plain DuckDB SQL, using recursive CTEs."""

from shelfscope.queries.analytics_sql import BETTER_SIMILAR_PER_PRODUCT
from shelfscope.queries.dumps_sql import PARSED_DUMP
from shelfscope.queries.workspace import DEFAULT_ASIN

COMPONENTS = """
WITH RECURSIVE edges(source, target) AS (
    FROM similar_products UNION SELECT similar_asin, asin FROM similar_products
),
labels(asin, component) USING KEY (asin) AS (
    SELECT asin, asin FROM products
    UNION ALL
    SELECT target, min(l.component)
    FROM labels l JOIN edges ON source = l.asin JOIN recurring.labels known ON known.asin = target
    WHERE l.component < known.component GROUP BY target
)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM labels
"""

PAGERANK = """
WITH RECURSIVE links AS (
    SELECT *, count(*) OVER (PARTITION BY asin) AS out_links FROM similar_products
),
scores(step, asin, score) AS (
    SELECT 0, asin, 1 / count(*) OVER () FROM products
    UNION ALL
    SELECT step + 1, asin,
           (0.15 + 0.85 * sum(if(asin IN (SELECT asin FROM links), 0, score)) OVER ())
           / count(*) OVER () + 0.85 * coalesce(inflow, 0)
    FROM scores LEFT JOIN (
        SELECT similar_asin AS asin, sum(score / out_links) AS inflow
        FROM scores JOIN links USING (asin) GROUP BY similar_asin) USING (asin)
    WHERE step < 20
)
SELECT asin, score FROM scores WHERE step = 20
"""

REACHABLE_PRODUCTS = f"""
WITH RECURSIVE reached(asin, hops, via_asin) USING KEY (asin) AS (
    SELECT asin, 0, NULL::TEXT FROM products WHERE asin = '{DEFAULT_ASIN}'
    UNION ALL
    SELECT similar_asin, min(hops) + 1, min(asin)
    FROM reached JOIN similar_products USING (asin)
    WHERE similar_asin NOT IN (SELECT asin FROM recurring.reached) GROUP BY similar_asin
)
SELECT asin, hops, via_asin, salesrank FROM reached JOIN products USING (asin)
"""

BEST_SELLING_ALTERNATIVES = f"""
WITH RECURSIVE steps AS (FROM ({BETTER_SIMILAR_PER_PRODUCT}) WHERE place = 1),
trails(asin, final_asin, final_salesrank, step_count) AS (
    SELECT asin, asin, salesrank, 0 FROM products
    UNION ALL
    SELECT t.asin, similar_asin, similar_salesrank, step_count + 1
    FROM trails t JOIN steps s ON s.asin = final_asin
)
SELECT * FROM trails QUALIFY step_count = max(step_count) OVER (PARTITION BY asin)
"""

CATEGORY_ANCESTORS = f"""
WITH RECURSIVE {PARSED_DUMP},
steps AS (
    SELECT DISTINCT a.category_name AS parent, b.category_name AS child
    FROM dump_tags a JOIN dump_tags b USING (file_name, line_no) WHERE b.depth = a.depth + 1
),
pairs(ancestor, descendant, distance) USING KEY (ancestor, descendant) AS (
    SELECT parent, child, 1 FROM steps
    UNION ALL
    SELECT DISTINCT p.ancestor, child, p.distance + 1
    FROM pairs p JOIN steps ON parent = p.descendant
    ANTI JOIN recurring.pairs known ON known.ancestor = p.ancestor AND known.descendant = child
)
SELECT * FROM pairs WHERE ancestor <> descendant
"""
