"""Test ranked search against brute-force scoring. All texts are synthetic."""

import math
import re
from collections import Counter, defaultdict

import pytest

from shelfscope.llm import lexical, signatures
from shelfscope.llm.lexical import Ranking, SignatureIndex
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, ascii_lower, generate_words
from tests.support import make_df, collect_rows

DUPLICATE_TEXT = " ".join(generate_words("copied", 40))
DOCS = [
    *((n, " ".join(generate_words(n, 3 + n * 7 % 400))) for n in range(400)),
    *((n, DUPLICATE_TEXT) for n in range(700, 500, -1)),
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            "ONE,one\x7fOne_É é",
            "w1 " * 999,
            " ".join(generate_words(0, 200_000)),
        ],
        800,
    ),
    *[(5, "twice over")] * 2,
    (None, "twice over"),
]
QUERIES = [
    *((n, " ".join(generate_words(f"q{n}", 2 + n))) for n in range(25)),
    *enumerate(
        [
            DUPLICATE_TEXT,
            None,
            "",
            "?!",
            "unheard",
            "OnE É",
            " ".join(generate_words("long", 3000)),
        ],
        30,
    ),
    (40, "twice"),
    (40, "one twice"),
    (None, "over"),
]


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))


def score_all(docs, queries, k, k1_tenths=8, b_percent=90):
    doc_terms = [(doc, Counter(tokenize(doc[1]))) for doc in docs if tokenize(doc[1])]
    doc_freq = Counter(term for _, counts in doc_terms for term in counts)
    total_length = sum(counts.total() for _, counts in doc_terms)
    query_terms = defaultdict(set)
    for query_id, text in queries:
        query_terms[query_id] |= set(tokenize(text))

    def score(terms, counts):
        length_norm = (
            100
            - b_percent
            + b_percent * counts.total() * len(doc_terms) // total_length
        )
        return sum(
            math.floor(
                1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freq[term] + 1))
            )
            * (10**9 * counts[term] // (1000 * counts[term] + k1_tenths * length_norm))
            for term in terms & counts.keys()
        )

    ranked = set()
    for query_id, terms in query_terms.items():
        scores = [
            (doc[0], score(terms, counts)) for doc, counts in dict(doc_terms).items()
        ]
        scores.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0]))
        ranked |= {
            (query_id, rank, *hit) for rank, hit in enumerate(scores[:k], 1) if hit[1]
        }
    return ranked


def make_queries_df(spark, queries):
    return make_df(
        spark, "query_id long, text string, term int", [(*row, 0) for row in queries]
    )


def test_reloaded_index_returns_top_k_and_prunes_candidates(
    spark, tmp_path, monkeypatch
):
    docs = documents(spark, DOCS)
    pair_counts = []
    original_exact_scores = lexical._exact_scores

    def exact_scores_spy(pairs, **kwargs):
        pair_counts.append(pairs.count())
        return original_exact_scores(pairs, **kwargs)

    monkeypatch.setattr(lexical, "_exact_scores", exact_scores_spy)
    lexical.build_index(docs).save(f"{tmp_path}/index")
    index = SignatureIndex.load(spark, f"{tmp_path}/index")
    hits = collect_rows(
        lexical.search(index, docs, make_queries_df(spark, QUERIES), k=3)
    )
    assert Counter(hits) == Counter(score_all(DOCS, QUERIES, 3))
    assert len(pair_counts) == 2 and sum(pair_counts) < len(DOCS) * len(QUERIES) / 8


def test_search_is_exact_with_signature_collisions_and_small_blocks_and_batches(
    spark, monkeypatch
):
    for name, value in {
        "BITS_PER_ENTRY": 1,
        "_BLOCK_DOCUMENTS": 11,
        "_STEP_QUERIES": 4,
    }.items():
        monkeypatch.setattr(signatures, name, value)
    docs = documents(spark, DOCS).coalesce(2)
    ranking = Ranking(k1_tenths=12, b_percent=100)
    index = lexical.build_index(docs)
    hits = lexical.search(
        index, docs, make_queries_df(spark, QUERIES), 10, ranking, batch_cells=1000
    )
    assert Counter(collect_rows(hits)) == Counter(score_all(DOCS, QUERIES, 10, 12, 100))


@pytest.mark.parametrize(
    "docs, queries", [([], QUERIES), ([(1, None)], QUERIES), (DOCS[:9], [])]
)
def test_empty_input_returns_no_rows(spark, docs, queries):
    hits = lexical.ranked_search(
        documents(spark, docs), make_queries_df(spark, queries)
    )
    assert (
        hits.columns == ["query_id", "rank", "doc_id", "score"] and hits.collect() == []
    )
