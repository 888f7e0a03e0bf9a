"""Additive models of a review's rating and helpfulness.

A prediction is the global mean plus one offset per factor, such as the product and the customer
(Koren's baseline predictors, KDD 2008). Offsets are stored as DataFrames, so the model scales with
the data and is never collected to the driver. Unseen products and customers get no offset.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, expr, lit

from shelfscope.plans.joins import lookup
from shelfscope.plans.scratch import materialize
from shelfscope.schema import RATING_RANGE


@dataclass(frozen=True)
class EffectsModel:
    mean: float
    offsets: Mapping[str, DataFrame]
    bounds: tuple[float, float]

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``; ``df`` needs only the factor columns."""
        lower, upper = self.bounds
        clipped = expr(f"least(greatest(_estimate, {lower}), {upper})")
        return _estimate(df, self.mean, self.offsets).select(
            *df.columns, clipped.alias(output_col)
        )


def fit_effects(
    df: DataFrame,
    target: Column,
    shrinkage: Mapping[str, float],
    bounds: tuple[float, float],
    num_iterations: int = 1,
) -> EffectsModel:
    """Fit each factor in turn to the residuals of the other factors (backfitting).

    ``shrinkage`` maps each factor to its regularisation strength. Offsets are shrunk towards 0 as
    if they had that many extra zero-residual rows, so a few reviews cannot yield an extreme offset.
    """
    training = df.select(*shrinkage, target.alias("_target")).filter(
        "_target IS NOT NULL"
    )
    mean = training.agg(coalesce(avg("_target"), lit(sum(bounds) / 2))).first()[0]
    offsets: dict[str, DataFrame] = {}
    for factor in list(shrinkage) * num_iterations:
        offsets.pop(factor, None)
        offset = expr(
            f"sum(_target - _estimate) / (count(*) + {shrinkage[factor]}) AS _offset"
        )
        fitted = _estimate(training, mean, offsets).groupBy(factor).agg(offset)
        offsets[factor] = materialize(fitted, "offsets")
    return EffectsModel(mean, offsets, bounds)


def fit_ratings(reviews: DataFrame) -> EffectsModel:
    """Fit a rating model with product and customer bias terms."""
    return fit_effects(
        reviews, col("rating"), {"asin": 4, "customer_id": 4}, RATING_RANGE
    )


def fit_helpfulness(reviews: DataFrame) -> EffectsModel:
    """Fit a model of :func:`helpful_share` from the review's rating, author and product."""
    shrinkage = {"rating": 1, "customer_id": 4, "asin": 40}
    return fit_effects(reviews, helpful_share(), shrinkage, bounds=(0, 1))


def helpful_share() -> Column:
    """Return a review's fraction of helpful votes, clipped to [0, 1]; null if it has no votes."""
    return expr("IF(votes > 0, least(greatest(helpful / votes, 0), 1), NULL)")


def _estimate(
    df: DataFrame, mean: float, offsets: Mapping[str, DataFrame]
) -> DataFrame:
    estimated = df.withColumn("_estimate", lit(mean))
    for factor, factor_offsets in offsets.items():
        estimated = (
            lookup(estimated, factor_offsets, factor, "left", keys_from=df)
            .withColumn("_estimate", expr("_estimate + coalesce(_offset, 0)"))
            .drop("_offset")
        )
    return estimated
