"""Product group classification from titles."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfscope.schema import MISSING_GROUP


def classify_groups(products: DataFrame, known: DataFrame) -> DataFrame:
    """Train on the titles and groups in ``known`` and add ``predicted_group`` to ``products``."""
    if known.isEmpty():
        return products.withColumn("predicted_group", lit(MISSING_GROUP))
    classified = fit_group_classifier(known).transform(products)
    return classified.select(*products.columns, "predicted_group")


def fit_group_classifier(
    products: DataFrame, num_features: int = 2**17
) -> PipelineModel:
    """Fit a Naive Bayes pipeline that adds ``predicted_group`` based on the words in ``title``.

    Words are hashed into ``num_features`` buckets, so model size is independent of vocabulary size.
    """
    indexer = StringIndexer(inputCol="product_group", outputCol="label").fit(products)
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(
                inputCol="title",
                outputCol="words",
                pattern=r"[\p{L}\p{M}\p{N}]+",
                gaps=False,
            ),
            HashingTF(
                inputCol="words",
                outputCol="features",
                numFeatures=num_features,
                binary=True,
            ),
            NaiveBayes(smoothing=0.3),
            IndexToString(
                inputCol="prediction",
                outputCol="predicted_group",
                labels=indexer.labels,
            ),
        ]
    )
    return pipeline.fit(indexer.transform(products))
