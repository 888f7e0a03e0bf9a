"""Build a training mix from raw documents in five sequential stages.

Every stage takes the Spark session, the previous stage's documents and the table directory. All but
the last preserve the input schema, including any extra columns, and empty input produces empty
output. No stage truncates or skips a text because of its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.llm import decontamination, jaccard, mixing, substrings, toxicity
from shelfscope.llm.documents import read_corpus_table
from shelfscope.llm.queries import MIX_BUDGET, plan_standard_mix
from shelfscope.plans.scratch import scratch_scope, shared_folder, write_table
from shelfscope.sources.files import OwnedFolder

# Workers retain the memory allocated for their largest Arrow batch, which is 64 MB by default.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "8m"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on ``labels``. Keep null and empty texts."""
    _set_default_arrow_batch_size(spark)
    model = toxicity.train_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates at a Jaccard similarity threshold of 0.8 over five-word shingles.

    Keeps the first document of each connected group and one copy of any duplicated row. Texts
    without words are not considered duplicates of each other.
    """
    return jaccard.drop_near_duplicates(
        docs, jaccard.SimilarityConfig(shingle_words=5, threshold=0.8)
    )


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans of 50+ words seen in earlier documents, updating ``n_chars`` on changed rows.

    Documents that lose all their words are dropped; those that had none to begin with are kept.
    """
    return substrings.deduplicate_table_substrings(docs, min_words=50)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Keep null and empty texts."""
    benchmark_items = decontamination.build_completion_items(
        read_corpus_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, benchmark_items)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the standard mix, tagging each copy with its ``epoch``.

    A null source is treated as a separate source, and a null text counts as zero words.
    """
    return mixing.sample_mix(
        docs, plan_standard_mix(mixing.measure_documents(docs)), MIX_BUDGET
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeats),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from ``documents``, materializing each stage's output as Parquet.

    Each output is deleted once the next is written, so only the mix remains in the shared folder.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = OwnedFolder(spark, shared_folder(spark), name)
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), folder.path())
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Use small Arrow batches for the rest of the session, unless a size is already configured."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
