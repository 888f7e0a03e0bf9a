"""Toxic span detection and document scoring with a word-level conditional random field (CRF).

The CRF is trained on a bounded sample and then applied to each full text during the scan, without
a shuffle. Training requires word-level tags. If only document labels are available, the tags are
derived first: a word in a toxic document is tagged toxic if it, or its stem, is significantly
overrepresented in toxic documents. A document's score is a logistic function of its expected toxic
word count under the marginals, both in total and per hundred words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    min_by,
    octet_length,
    struct,
    xxhash64,
)

from shelfscope.llm.batches import (
    slices_by_bytes,
    flatten,
    build_list_array,
    column_to_numpy,
    find_run_starts,
)
from shelfscope.llm.crf import Tagger, fit_tagger, minimise, extract_word_features
from shelfscope.llm.documents import keyed_texts, nondeterministic_arrow_udf
from shelfscope.llm.words import CASELESS_NO_PUNCTUATION, Words, ngram_hashes
from shelfscope.plans.compose import union_all
from shelfscope.plans.scratch import materialize, scratch_scope
from shelfscope.sources.files import Folder

THRESHOLD = 0.7
# Minimum toxic document count and toxic-to-clean frequency ratio for a cue feature.
MIN_CUE_DOCUMENTS, MIN_CUE_RATIO = 3, 20
# Shingle size, in words, for near-duplicate detection.
SHINGLE_WORDS = 5

_PREDICTION_SCHEMA = "score double, spans array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the calibration weights that map its marginals to a document score."""

    tagger: Tagger
    calibration: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new folder so later crawls can be scored with the same weights."""
        params = vars(self.tagger) | {"calibration": self.calibration}
        payload = {name: np.asarray(value).tolist() for name, value in params.items()}
        Folder(spark, path).publish_json("model.json", payload)

    @staticmethod
    def load(spark: SparkSession, path: str) -> ToxicityModel:
        params = Folder(spark, path).read_json("model.json")
        features = np.array(params["features"], np.int32)
        weights = np.array(params["weights"], np.float32)
        tagger = Tagger(features, weights, params["bias"], params["coupling"])
        return ToxicityModel(tagger, np.array(params["calibration"]))


def train_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 3000,
    max_bytes: int = 8 * 2**20,
) -> ToxicityModel:
    """Train the CRF on ``labels``: ``(doc_id, toxic)`` with 1 for toxic and 0 for clean.

    Full texts are sampled by hash, up to ``max_documents`` and ``max_bytes`` per class, and all of
    them are used for training. Near-duplicates within a class are downweighted to count as one
    document in cue selection. Null labels and ids are ignored, duplicate rows count once, and a
    document with conflicting labels is treated as toxic. If either class has no examples, as with
    empty tables, the model detects nothing. If ``labels`` has a ``toxic_spans`` column in the
    format returned by :func:`score_toxicity`, those spans provide the word tags.
    """
    sample = _sample_training_data(docs, labels, max_documents, max_bytes)
    words = Words(sample["text"].combine_chunks(), CASELESS_NO_PUNCTUATION)
    toxic = column_to_numpy(sample["toxic"])
    spans = sample["spans"].combine_chunks()
    del sample
    pa.default_memory_pool().release_unused()
    doc_weights = _near_duplicate_weights(words, toxic)
    has_spans = "toxic_spans" in labels.columns
    tags = (
        _inside(words, spans) if has_spans else derive_tags(words, toxic, doc_weights)
    )
    return fit_model(words, tags, toxic, doc_weights)


def fit_model(
    words: Words, tags: np.ndarray, toxic: np.ndarray, doc_weights: np.ndarray
) -> ToxicityModel:
    """Fit the CRF on word tags, then calibrate the score on weighted document labels."""
    tagger = fit_tagger(words, tags)
    if not tags.any():
        return ToxicityModel(tagger, np.array([0, 0, tagger.bias]))
    doc_features = _aggregate_marginals(words, tagger.reader()(words))
    signs = np.where(toxic, 1, -1)

    def loss(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        margins = signs * (doc_features @ coefs)
        gradient = -(doc_weights * signs * _logistic(-margins)) @ doc_features
        return (
            doc_weights @ np.logaddexp(0, -margins) + coefs @ coefs / 40,
            gradient + coefs / 20,
        )

    return ToxicityModel(tagger, minimise(loss, np.zeros(3), steps=100))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and ``toxic_spans`` to each row.

    A span is a maximal run of words with marginals above 0.5, given as zero-based, end-exclusive
    ``(start, end)`` character offsets. Texts are never truncated. Null and empty texts get the same
    score as a text with no toxic words. Only ``text`` is read, so duplicate rows get the same
    score. Empty input returns an empty DataFrame.
    """
    # Keep ToxicityModel out of the closure: it references file helpers that executors may lack.
    tagger = model.tagger
    calibration = model.calibration

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_marginals = tagger.reader()
        for texts in batches:
            chunks = (
                Words(texts[row_slice], CASELESS_NO_PUNCTUATION)
                for row_slice in slices_by_bytes(texts)
            )
            yield pa.concat_arrays(
                [_build_predictions(w, get_marginals(w), calibration) for w in chunks]
            )

    prediction = nondeterministic_arrow_udf(predict, _PREDICTION_SCHEMA)("text")
    return (
        docs.drop("toxicity", "toxic_spans")
        .select(struct("*").alias("row"), prediction.alias("verdict"))
        .selectExpr(
            "row.*", "verdict.score AS toxicity", "verdict.spans AS toxic_spans"
        )
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    scored = score_toxicity(docs.select("text", struct("*").alias("document")), model)
    return scored.filter(col("toxicity") < threshold).select("document.*")


def derive_tags(words: Words, toxic: np.ndarray, doc_weights: np.ndarray) -> np.ndarray:
    """Tag words in toxic documents that have a cue, a feature significantly linked to toxicity.

    A second pass compares only the still-untagged toxic documents with the clean ones, which makes
    rarer cues detectable.
    """
    doc_indices = words.owners().astype(np.int32)
    representatives, vocab_ids = words.kinds()
    features = extract_word_features(words, representatives).astype(np.int32)
    tags = np.zeros(len(words), bool)
    untagged_toxic = toxic.copy()
    for _ in range(2):
        mask = (untagged_toxic | ~toxic)[doc_indices]
        if words.counts[untagged_toxic].any() and words.counts[~toxic].any():
            for feature_ids in features:
                cues = _select_cue_features(
                    feature_ids[vocab_ids[mask]], doc_indices[mask], toxic, doc_weights
                )
                tags |= np.isin(feature_ids, cues)[vocab_ids] & toxic[doc_indices]
        untagged_toxic[doc_indices[tags]] = False
    return tags


def _select_cue_features(
    features: np.ndarray,
    doc_indices: np.ndarray,
    toxic: np.ndarray,
    doc_weights: np.ndarray,
) -> np.ndarray:
    """Select cues by log-likelihood ratio, correcting for the number of features tested."""
    prior = np.average(
        toxic, weights=doc_weights * np.bincount(doc_indices, minlength=len(toxic))
    )
    feature_ids, posting_docs, term_weights = _feature_postings(
        features, doc_indices, len(toxic)
    )
    is_toxic = toxic[posting_docs]
    posting_doc_weights = doc_weights.astype(np.float32)[posting_docs]
    term_weights *= posting_doc_weights
    run_starts = find_run_starts(feature_ids)
    toxic_freq, clean_freq = (
        np.add.reduceat(term_weights * mask, run_starts)
        for mask in (is_toxic, ~is_toxic)
    )
    toxic_rate = np.clip(toxic_freq / (toxic_freq + clean_freq), 1e-9, 1 - 1e-9)
    llr = toxic_freq * np.log(toxic_rate / prior) + clean_freq * np.log(
        (1 - toxic_rate) / (1 - prior)
    )
    return feature_ids[run_starts][
        (
            np.add.reduceat(posting_doc_weights * is_toxic, run_starts).round()
            >= MIN_CUE_DOCUMENTS
        )
        & (toxic_freq / prior >= MIN_CUE_RATIO * clean_freq / (1 - prior))
        & (llr >= np.log(len(run_starts)))
    ]


def _feature_postings(
    features: np.ndarray, doc_indices: np.ndarray, num_docs: int
) -> tuple[np.ndarray, ...]:
    """Return feature, document and weight arrays for each distinct pair, sorted by feature.

    The weight is a capped sublinear term frequency, so repeats within a document count far less
    than occurrences in additional documents.
    """
    keys = features * np.int64(num_docs) + doc_indices
    keys.sort()
    run_starts = find_run_starts(keys)
    weights = np.minimum(1 + np.log(np.diff(run_starts, append=len(keys))), 2)
    keys = keys[run_starts]
    return (
        (keys // num_docs).astype(np.int32),
        (keys % num_docs).astype(np.int32),
        weights,
    )


def _inside(words: Words, spans: pa.Array) -> np.ndarray:
    """Return a mask of the words that start inside one of their document's spans."""
    tags = np.zeros(len(words), bool)
    starts = _byte_to_char_offsets(words, words.owners(), words.starts)
    for row, span in zip(*flatten(spans)):
        doc_slice = slice(*words.bounds[row : row + 2])
        tags[doc_slice] |= (span["start"].as_py() <= starts[doc_slice]) & (
            starts[doc_slice] < span["end"].as_py()
        )
    return tags


def _byte_to_char_offsets(
    words: Words, rows: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Convert byte offsets to per-text character offsets by skipping UTF-8 continuation bytes."""
    continuations = np.flatnonzero(np.frombuffer(words.raw, np.uint8) >> 6 == 2)
    doc_starts = words.origins[rows]
    return (
        offsets
        - doc_starts
        - (continuations.searchsorted(offsets) - continuations.searchsorted(doc_starts))
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> pa.Table:
    spans = (
        "filter(toxic_spans, s -> s.start < s.end)"
        if "toxic_spans" in labels.columns
        else "0"
    )
    valid_labels = (
        labels.filter("int(toxic) IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("max(int(toxic)) = 1 AS toxic"), expr(f"max({spans}) AS spans"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = union_all(
        valid_labels.filter(condition).orderBy(xxhash64("doc_id")).limit(max_documents)
        for condition in ("toxic", "NOT toxic")
    )
    with scratch_scope(docs.sparkSession):
        texts = (
            keyed_texts(docs)
            .filter("text IS NOT NULL")
            .join(broadcast(sampled_labels), "doc_id")
        )
        deduplicated = texts.groupBy(*sampled_labels.columns).agg(
            min_by("text", "key").alias("text")
        )
        sample = materialize(deduplicated, "sample")
        sizes = sample.select(
            xxhash64("doc_id"), "doc_id", "toxic", octet_length("text")
        )
        remaining_bytes = {True: max_bytes, False: max_bytes}
        selected_ids = []
        for _, doc_id, toxic, size in sorted(sizes.collect()):
            if size <= remaining_bytes[toxic]:
                remaining_bytes[toxic] -= size
                selected_ids.append(f"{doc_id}L")
        table = sample.filter(
            f"doc_id IN ({', '.join(selected_ids) or 'NULL'})"
        ).toArrow()
    return table.sort_by("doc_id")


def _near_duplicate_weights(words: Words, toxic: np.ndarray) -> np.ndarray:
    """Return document weights of about ``1 / n`` for each of ``n`` near-duplicates in a class.

    The weight is the mean, over a document's shingles, of one over their document frequency within
    its class. Without it, every word of a duplicated document could become a cue.
    """
    doc_weights = np.ones(len(toxic))
    doc_bits = np.uint64(len(toxic).bit_length())
    for label in (False, True):
        class_docs = np.flatnonzero((toxic == label) & (words.counts >= SHINGLE_WORDS))
        if not len(class_docs):
            continue
        hashes = np.split(words.hashes, words.bounds[1:])
        shingles = (ngram_hashes(hashes[doc], SHINGLE_WORDS) for doc in class_docs)
        keys = np.concatenate(
            [h << doc_bits | np.uint64(doc) for doc, h in zip(class_docs, shingles)]
        )
        keys.sort()
        keys = keys[find_run_starts(keys)]
        doc_freqs = np.diff(find_run_starts(keys >> doc_bits), append=len(keys))
        doc_indices = (keys % 2**doc_bits).view(np.int64)
        weight_sums = np.bincount(doc_indices, np.repeat(1 / doc_freqs, doc_freqs))
        doc_weights[class_docs] = (
            weight_sums[class_docs] / np.bincount(doc_indices)[class_docs]
        )
    return doc_weights


def _aggregate_marginals(words: Words, marginals: np.ndarray) -> np.ndarray:
    """Aggregate word marginals into document features: log count, log density and intercept.

    Marginals are squared so that small probabilities do not accumulate over a very long text.
    """
    expected = np.bincount(words.owners(), marginals**2, len(words.counts))
    density = 100 * expected / np.maximum(words.counts, 100)
    return np.column_stack(
        [np.log1p(expected), np.log1p(density), np.ones(len(expected))]
    )


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _build_predictions(
    words: Words, marginals: np.ndarray, calibration: np.ndarray
) -> pa.StructArray:
    doc_indices = words.owners()
    num_docs = len(words.counts)
    scores = _logistic(
        (_aggregate_marginals(words, marginals) * calibration).sum(axis=1)
    )

    toxic_words = np.flatnonzero(marginals > 0.5)
    run_starts = find_run_starts(
        toxic_words - np.arange(len(toxic_words)) + doc_indices[toxic_words]
    )
    first = toxic_words[run_starts]
    last = toxic_words[np.append(run_starts, len(toxic_words))[1:] - 1]
    rows = doc_indices[first]
    char_offsets = _byte_to_char_offsets(
        words, rows, np.stack([words.starts[first], words.ends[last]])
    )
    spans = pa.StructArray.from_arrays(list(char_offsets), ["start", "end"])
    return pa.StructArray.from_arrays(
        [scores, build_list_array(np.bincount(rows, minlength=num_docs), spans)],
        ["score", "spans"],
    )
