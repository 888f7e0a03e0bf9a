"""Test rating rollups over time."""

from shelfscope.operators.trends import rating_rollup
from shelfscope.plans import sizing
from shelfscope.plans.scratch import materialize
from tests.shuffles import recorded
from tests.support import collect_rows


def test_rollup_is_exact_without_shuffling_reviews_per_level(spark, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_ROWS", 4000)
    reviews = spark.range(0, 6000, 1, 2).selectExpr(
        "string(id % 11) AS asin",
        "CASE WHEN id % 3 = 0 THEN 'busy' WHEN id % 50 > 1 THEN string(id % 1900) END customer_id",
        "IF(id % 97 = 0, NULL, date_add(DATE '2020-01-01', int(id % 700))) AS review_date",
        "IF(id % 97 = 0, NULL, int(id % 5 + 1)) AS rating",
    )
    products = spark.range(10).selectExpr("string(id)", "nullif(string(id % 3), '0')")
    products = products.toDF("asin", "product_group")
    with recorded(spark) as metrics:
        actual = materialize(rating_rollup(reviews, products), "subtotals")
    expected = spark.sql(
        """SELECT elt(bit_count(grouping_id()) + 1, 'month', 'year', 'group', 'all'), product_group,
                  year(review_date), month(review_date), count(*), count(DISTINCT customer_id),
                  avg(rating)
           FROM {rows} GROUP BY ROLLUP(product_group, year(review_date), month(review_date))""",
        rows=reviews.join(products, "asin"),
    )
    assert collect_rows(actual) == collect_rows(expected)
    assert metrics.rows("customer_id", "product_group") <= 6000
    assert max(shuffle.tasks for shuffle in metrics.shuffles) == 6
