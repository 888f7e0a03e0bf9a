"""Customer segmentation by review count, average rating and helpfulness."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit

from shelfscope.operators.affinity import exclude_guest_reviews
from shelfscope.plans.scratch import materialize

_FEATURES = ("ln(review_count)", "avg_rating", "log1p(greatest(avg_helpful, 0))")


def segment_customers(
    reviews: DataFrame, num_segments: int = 8, seed: int = 0
) -> DataFrame:
    """Return each non-guest customer's review count, averages and k-means ``segment``.

    Features are standardised to mean 0 and variance 1. Many customers have identical features, so
    k-means is fitted on the distinct points, weighted by customer count.
    """
    customers = materialize(
        exclude_guest_reviews(reviews)
        .groupBy("customer_id")
        .agg(
            expr("count(*) AS review_count"),
            expr("avg(rating) AS avg_rating"),
            expr("avg(helpful) AS avg_helpful"),
        ),
        "customers",
    )
    feature_stats = customers.selectExpr(
        *(f"(avg({x}), IF(min({x}) < max({x}), stddev_pop({x}), 0))" for x in _FEATURES)
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return customers.withColumn("segment", lit(0))
    scaled = [
        (expr(feature) - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(_FEATURES, feature_stats)
    ]
    feature_vector = array_to_vector(array(*scaled))
    distinct_points = customers.groupBy(
        "review_count", "avg_rating", "avg_helpful"
    ).count()
    kmeans = KMeans(
        k=num_segments, seed=seed, weightCol="count", predictionCol="segment", tol=0.01
    )
    model = kmeans.fit(distinct_points.withColumn("features", feature_vector))
    return model.transform(customers.withColumn("features", feature_vector)).drop(
        "features"
    )
