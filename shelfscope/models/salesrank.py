"""Sales rank estimation from a product's group, reviews and links."""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfscope.plans.joins import lookup
from shelfscope.plans.scratch import materialize
from shelfscope.schema import INT32_RANGE

_FEATURES = {
    "log_reviews": "log1p(review_count)",
    "log_reviews_squared": "pow(log1p(review_count), 2)",
    "is_reviewed": "sign(review_count)",
    "avg_rating": "avg_rating",
    "log_links_in": "log1p(links_in)",
    "log_links_out": "log1p(links_out)",
    "group_offset": "group_offset",
    "neighbour_offset": "neighbour_offset",
}
_GROUP_SHRINKAGE = 10


def estimate_salesranks(
    products: DataFrame, training: DataFrame, reviews: DataFrame, links: DataFrame
) -> DataFrame:
    """Return ``(asin, estimated_rank)`` for every product that is not in ``training``.

    Sales ranks are read only from ``training`` and must be positive.
    The model is a ridge regression on log rank, fitted in one pass.
    """
    ranks = training.selectExpr("asin", "product_group", "ln(salesrank) AS log_rank")
    mean, stddev = ranks.selectExpr(
        "coalesce(avg(log_rank), 0D)", "stddev_pop(log_rank)"
    ).first()
    features = materialize(
        _build_features(products, ranks, mean, reviews, links), "features"
    )
    unlabelled = features.filter("log_rank IS NULL")
    if stddev:
        assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
        regression = LinearRegression(
            labelCol="log_rank", regParam=0.001, solver="normal"
        )
        model = regression.fit(
            assembler.transform(features.filter("log_rank IS NOT NULL"))
        )
        predictions = model.transform(assembler.transform(unlabelled))
    else:
        predictions = unlabelled.withColumn("prediction", lit(mean))
    clipped = f"least(greatest(prediction, 0), {math.log(INT32_RANGE[1])}D)"
    return predictions.selectExpr("asin", f"exp({clipped}) AS estimated_rank")


def _build_features(
    products: DataFrame,
    ranks: DataFrame,
    mean: float,
    reviews: DataFrame,
    links: DataFrame,
) -> DataFrame:
    offsets = ranks.withColumn("offset", col("log_rank") - mean)
    group_features = offsets.groupBy("product_group").agg(
        F.expr(f"sum(offset) / (count(*) + {_GROUP_SHRINKAGE}) AS group_offset")
    )
    review_features = reviews.groupBy("asin").agg(
        F.expr("count(*) AS review_count"), F.expr("avg(rating) AS avg_rating")
    )
    edges = links.filter("asin <> similar_asin").selectExpr(
        "stack(2, asin, similar_asin, true, similar_asin, asin, false) AS (asin, neighbour, leaves)"
    )
    link_features = (
        lookup(
            edges,
            offsets.selectExpr("asin AS neighbour", "offset"),
            "neighbour",
            "left",
        )
        .groupBy("asin")
        .agg(
            F.expr("count_if(leaves) AS links_out"),
            F.expr("count_if(NOT leaves) AS links_in"),
            F.expr("sum(offset) / (count(offset) + 1) AS neighbour_offset"),
        )
    )
    feature_exprs = [
        f"coalesce({expr}, 0D) AS {name}" for name, expr in _FEATURES.items()
    ]
    return (
        lookup(
            products.select("asin", "product_group"),
            group_features,
            "product_group",
            "left",
        )
        .join(ranks.drop("product_group"), "asin", "left")
        .join(review_features, "asin", "left")
        .join(link_features, "asin", "left")
        .selectExpr("asin", "log_rank", *feature_exprs)
    )
