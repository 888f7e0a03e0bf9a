import math
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import col, lit

from shelfscope.llm import katz, ngram_tables
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    generate_words,
    split_words,
)
from tests.support import collect_rows

END = None


class ReferenceKatz:
    """Dictionary-based reference implementation of the Katz backoff model."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for context, word in (ngram for text in texts for ngram in self.events(text)):
            for start in range(len(context) + 1):
                self.followers[context[start:]][word] += 1
        counts_of_counts = [Counter() for _ in range(order)]
        for context, counts in self.followers.items():
            counts_of_counts[len(context)].update(counts.values())
        self.discounts = [
            katz.good_turing_discounts(histogram) for histogram in counts_of_counts
        ]
        self.known, self.weight = cache(self.known), cache(self.weight)

    def events(self, text):
        tokens = [END, *split_words(ascii_lower(text)), END]
        for pos in range(1, len(tokens)):
            yield tuple(tokens[max(pos - self.order + 1, 0) : pos]), tokens[pos]

    def known(self, context):
        counts = self.followers[context]
        discounts = self.discounts[len(context)]
        discounted = {
            word: c * discounts[min(c, katz.MAX_DISCOUNTED_COUNT)]
            for word, c in counts.items()
        }
        total = counts.total() + (discounted == counts)
        return {word: mass / total for word, mass in discounted.items()}

    def weight(self, context):
        lower_order_mass = sum(
            self.probability(context[1:], word, 1) for word in self.known(context)
        )
        return (1 - sum(self.known(context).values())) / (1 - lower_order_mass)

    def probability(self, context, word, unseen_words):
        if word in self.known(context):
            return self.known(context)[word]
        if not context:
            return (1 - sum(self.known(()).values())) / unseen_words
        return self.weight(context) * self.probability(context[1:], word, unseen_words)


@pytest.mark.parametrize("order", [2, 3])
def test_fitted_and_reloaded_model_scores_match_reference(spark, tmp_path, order):
    texts = [" ".join(generate_words(n, 5 * n, vocabulary=3000)) for n in range(50)]
    texts += [
        *EDGE_CASE_TEXTS,
        "Always Together " * 9,
        "together unheard",
        " ".join(generate_words(0, 9000)),
    ]
    rows = [*enumerate(texts), (7, texts[7]), (None, "w1 w2 always w1")]
    docs = documents(spark, rows).repartition(3)
    model, scores = katz.fit_and_score(docs, col("doc_id") % 3 != 0, order)

    reference = ReferenceKatz(
        [text for doc_id, text in rows if doc_id and doc_id % 3], order
    )
    unigrams = reference.followers[()]
    unseen = model.statistics.unseen_words
    assert all(min(discounts) < 1 for discounts in reference.discounts)
    for context in [(), (END,), ("always",), ("w1", "w1")[: order - 1], ("unheard",)]:
        probs = [
            reference.probability(context, word, unseen)
            for word in [*unigrams, "unheard"]
        ]
        assert sum(probs[:-1]) + unseen * probs[-1] == pytest.approx(1)

    def build_expected_row(doc_id, text):
        ngrams = list(reference.events(text))
        smoothed_total = unigrams.total() + 0.1 * (len(unigrams) + 1)
        baseline = sum(
            math.log10((unigrams[word] + 0.1) / smoothed_total) for _, word in ngrams
        )
        score = sum(
            math.log10(reference.probability(*ngram, unseen)) for ngram in ngrams
        )
        num_in_vocab = sum(word in unigrams for _, word in ngrams)
        return (
            doc_id,
            len(ngrams),
            num_in_vocab,
            pytest.approx(baseline),
            pytest.approx(score, rel=1e-8),
        )

    expected = [
        build_expected_row(*row)
        for row in sorted(rows, key=lambda row: (row[0] is None, row[0]))
    ]
    assert collect_rows(scores.drop("learned")) == expected
    model.save(str(tmp_path / "model"))
    reloaded = katz.KatzModel.load(spark, str(tmp_path / "model"))
    assert collect_rows(reloaded.score(docs.coalesce(1)).drop("learned")) == expected


def test_relays_limit_fan_out_per_block_without_changing_scores(spark, monkeypatch):
    docs = documents(
        spark,
        [(n, " ".join(generate_words(n, 5 * n, vocabulary=900))) for n in range(60)],
    )
    monkeypatch.setattr(ngram_tables, "SHARD_KEYS", 200)
    direct_model, expected = katz.fit_and_score(docs, col("doc_id") % 3 != 0)
    expected = collect_rows(expected.drop("learned"))

    monkeypatch.setattr(ngram_tables, "FAN_OUT_BITS", 3)
    model, scores = katz.fit_and_score(docs, col("doc_id") % 3 != 0)
    assert (
        model.statistics == direct_model.statistics and model.statistics.shard_bits == 6
    )
    for relayed_scores in (scores, direct_model.score(docs)):
        assert collect_rows(relayed_scores.drop("learned")) == expected
    requests = katz._build_count_requests(
        katz._blocks(docs, lit(True)), order=2, shard_bits=6
    )
    assert set(collect_rows(requests.groupBy("block", "n").count(), "count")) == {(8,)}


def test_good_turing_discounted_mass_equals_singleton_count():
    counts_of_counts = [0, 1000, 300, 140, 80, 50, 35]
    discounts = katz.good_turing_discounts(counts_of_counts)
    assert discounts[1] == pytest.approx((0.6 - 0.21) / 0.79)
    assert sum(
        (1 - d) * c * counts_of_counts[c] for c, d in enumerate(discounts)
    ) == pytest.approx(counts_of_counts[1])
    assert katz.good_turing_discounts([0, 1, 9, 0, 0, 0, 0]) == [1] * 7


def test_handles_empty_training_set_and_empty_input(spark):
    _, scores = katz.fit_and_score(documents(spark, [(1, "a b")]), lit(False))
    assert collect_rows(scores) == [(1, False, 3, 0, 0, 0)]
    assert katz.fit_and_score(documents(spark, []), lit(True))[1].count() == 0
