import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from shelfscope.llm import crf, toxicity
from shelfscope.llm.crf import Posterior
from shelfscope.llm.words import Words
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import make_df, physical_plan, collect_rows

# Synthetic insults: one stem with several suffixes, plus one unrelated word.
INSULTS = ["grumbleforth", "grumblefink", "grumblefog", "grumblefer", "zork"]
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_text(doc_id):
    rng = random.Random(doc_id)
    words = generate_words(doc_id, 80)
    for _ in range(3 * (doc_id % 4 == 0)):
        words.insert(rng.randrange(80), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    # Hundreds of duplicates of one toxic text must not cause its benign words to score as toxic.
    rows = [(n, generate_text(n)) for n in range(300)] + [
        (4 * n, generate_text(0)) for n in range(300, 500)
    ]
    labels = [(n, int(n % 4 == 0)) for n, _ in rows] + [(None, 1), (1, None), (-1, 1)]
    docs = documents(spark, [*rows, rows[0], (-1, None)])
    return toxicity.train_model(docs, make_df(spark, LABELS_SCHEMA, labels))


def test_forward_backward_matches_sum_over_all_tag_sequences():
    scores = np.random.default_rng(0).normal(0, 3, 11)
    coupling = 1.7
    tag_sequences = np.array(list(product([0, 1], repeat=11)))
    pairs = np.delete(tag_sequences[:, 1:] * tag_sequences[:, :-1], [2, 3], axis=1).sum(
        axis=1
    )
    weights = np.exp(tag_sequences @ scores + coupling * pairs)
    posterior = Posterior(scores, coupling, np.array([0, 3, 3, 4, 11]))
    assert posterior.marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert posterior.expected_pairs() == pytest.approx(weights @ pairs / weights.sum())
    assert posterior.log_partition() == pytest.approx(np.log(weights.sum()))


def test_classifies_held_out_documents_in_one_pass_without_shuffle(spark, model):
    sanitized_text = " ".join(
        word for word in generate_text(0).split() if word not in INSULTS
    )
    clean_rows = [(n, generate_text(n)) for n in range(5000, 5200) if n % 4]
    clean_rows += enumerate(
        [*EDGE_CASE_TEXTS, sanitized_text, " ".join(generate_words(1, 200_000))]
    )
    clean_rows += [(None, "w1"), clean_rows[0]]
    docs = documents(
        spark, clean_rows + [(n, generate_text(n)) for n in range(5000, 5200, 4)]
    )
    filtered_df = toxicity.drop_toxic(docs, model)
    assert physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert "Exchange" not in physical_plan(filtered_df)
    assert collect_rows(filtered_df) == collect_rows(documents(spark, clean_rows))


def test_learns_to_detect_toxic_edits_of_clean_texts(spark):
    clean_rows = [(2 * n, " ".join(generate_words(n, 80))) for n in range(200)]
    toxic_rows = [(doc_id + 1, f"{text} zork") for doc_id, text in clean_rows]
    docs = documents(spark, clean_rows + toxic_rows)
    model = toxicity.train_model(
        docs, make_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(300)])
    )
    assert (
        collect_rows(toxicity.drop_toxic(docs, model), "doc_id", "text") == clean_rows
    )


def test_likelihood_gradient_matches_finite_differences(monkeypatch):
    loss_fns = []
    monkeypatch.setattr(
        crf, "minimise", lambda loss, start, _: loss_fns.append(loss) or start
    )
    words = Words(pa.array(["a zork zork b", "", "zork a c"]))
    tagger = crf.fit_tagger(words, np.array([0, 1, 1, 0, 1, 0, 0], bool))
    [loss], params = loss_fns, np.random.default_rng(0).normal(
        size=len(tagger.features) + 2
    )
    steps = 1e-6 * np.eye(len(params))
    numerical_grad = [
        (loss(params + step)[0] - loss(params - step)[0]) / 2e-6 for step in steps
    ]
    assert loss(params)[1] == pytest.approx(numerical_grad, abs=1e-6)


def test_spans_use_character_offsets_and_cover_unseen_suffixes(spark, model):
    text = "é😀 w1 Zork, grumblefog w2 ü w3 grumblefinks"
    rows = toxicity.score_toxicity(
        documents(spark, [(1, "ß zork"), (2, text)]), model
    ).collect()
    span_texts = [
        [row.text[start:end] for start, end in row.toxic_spans] for row in rows
    ]
    assert span_texts == [["zork"], ["Zork, grumblefog", "grumblefinks"]]


def test_learns_context_dependent_toxicity_from_labelled_spans(spark):
    phrases = ["blue snark"] * 30 + ["snark"] * 30
    rows = [
        (n, f"é {phrase} {' '.join(generate_words(n, 30))}")
        for n, phrase in enumerate(phrases)
    ]
    labels = [(n, 1, [(2, 12), None]) if n < 30 else (n, 0, None) for n in range(60)]
    labels_df = make_df(
        spark,
        f"{LABELS_SCHEMA}, toxic_spans array<struct<start: long, end: long>>",
        labels,
    )
    model = toxicity.train_model(documents(spark, rows), labels_df)
    scored_df = toxicity.score_toxicity(
        documents(spark, [(1, "snark w1 blue snark w2")]), model
    )
    assert scored_df.first().toxic_spans == [(9, 19)]


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(1, 0)]])
def test_flags_nothing_when_training_data_is_missing_a_class(spark, labels):
    docs = documents(spark, [(0, generate_text(0)), (1, generate_text(1))])
    model = toxicity.train_model(docs, make_df(spark, LABELS_SCHEMA, labels))
    assert toxicity.drop_toxic(docs, model).count() == 2
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_training_sample_respects_document_and_byte_limits(spark):
    docs = documents(spark, [(n, "x" * (10 if n % 2 else 100)) for n in range(40)])
    labels = make_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(40)])
    sample = toxicity._sample_training_data(
        docs, labels, max_documents=5, max_bytes=250
    )
    assert sorted(sample["toxic"].to_pylist()) == [False] * 2 + [True] * 5


def test_saved_model_gives_same_scores_and_cannot_be_overwritten(
    spark, model, tmp_path
):
    docs = documents(spark, [(n, generate_text(n)) for n in range(6000, 6020)])
    path = f"{tmp_path}/model"
    model.save(spark, path)
    scored_df = toxicity.score_toxicity(docs, toxicity.ToxicityModel.load(spark, path))
    assert collect_rows(scored_df) == collect_rows(toxicity.score_toxicity(docs, model))
    with pytest.raises(FileExistsError):
        model.save(spark, path)
