import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfscope.llm import token_ledger
from shelfscope.llm.token_ledger import TokenLedger
from shelfscope.llm.tokenizing import count_tokens
from shelfscope.sources.files import Folder
from tests.llm.corpus import documents
from tests.support import changed_settings, make_df, collect_rows, rows_scanned

COUNTS_SCHEMA = "doc_id long, source string, lang string, tokenizer string, tokens long, sign string"


def counts(spark, *rows):
    return make_df(spark, COUNTS_SCHEMA, [(*row, "extra") for row in rows])


def test_totals_reflect_upserts_and_deletes_and_commits_are_idempotent(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    assert ledger.totals().count() == 0
    first_batch = counts(
        spark,
        (1, "web", "en", "v1", 10),
        (1, "web", "en", "v1", 10),
        (1, "web", "en", "v2", 12),
        (2, "web", "en", "v1", 20),
        (2, "web", "en", "v2", 22),
        (3, None, None, None, None),
        (4, "code", "en", "v1", 5),
    )
    assert ledger.commit("first", first_batch)
    second_batch = counts(
        spark,
        (2, "books", "de", "v1", 25),
        (3, None, None, None, 3),
        (4, "code", "en", "v1", 5),
    )
    deletes_df = make_df(spark, "doc_id long", [(1,), (1,), (4,), (99,), (None,)])
    assert ledger.commit("second", second_batch, deletes_df)
    assert not TokenLedger(spark, str(tmp_path)).commit("first", first_batch)
    expected = [
        ("books", "de", "v1", 1, 25),
        ("code", "en", "v1", 1, 5),
        ("web", "en", "v2", 1, 22),
        (None, None, None, 1, 3),
    ]
    assert collect_rows(ledger.totals()) == expected

    ledger.compact()
    assert ledger.commit(
        "third", counts(spark), deleted=make_df(spark, "doc_id long", [(2,)])
    )
    assert collect_rows(ledger.totals()) == expected[1::2]
    assert collect_rows(ledger.counts(), "doc_id", "tokens") == [(3, 3), (4, 5)]


def test_failure_before_commit_leaves_ledger_unchanged(spark, tmp_path, monkeypatch):
    ledger = TokenLedger(spark, str(tmp_path))
    batch = counts(
        spark, *[(doc_id, "web", "en", "v1", 10) for doc_id in (1, None, None)]
    )
    with monkeypatch.context() as patcher, pytest.raises(AttributeError):
        patcher.delattr(Folder, "publish_json")
        ledger.commit("batch", batch)
    assert ledger.totals().count() == 0
    assert ledger.commit("batch", batch)
    assert collect_rows(ledger.totals()) == [("web", "en", "v1", 3, 30)]
    assert ledger.counts().count() == 3


def test_state_lists_only_latest_batch_and_earlier_batches_are_not_reapplied(
    spark, tmp_path, monkeypatch
):
    ledger = TokenLedger(spark, str(tmp_path))
    batch = counts(spark, (None, "web", "en", "v1", 1))
    first_id, second_id, third_id = batch_ids = ["crawl/1", "../é 2", ""]
    assert ledger.commit(first_id, batch)
    # Simulate a crash after writing the first batch's commit marker, before committing the second.
    with monkeypatch.context() as patcher, pytest.raises(AttributeError):
        patcher.delattr(TokenLedger, "_publish")
        ledger.commit(second_id, batch)
    assert ledger.commit(second_id, batch)
    ledger.compact()
    assert ledger.commit(third_id, batch)
    assert ledger._state()["batches"] == [third_id]
    assert not any(ledger.commit(batch_id, batch) for batch_id in batch_ids)
    assert collect_rows(ledger.totals()) == [("web", "en", "v1", 3, 3)]


def test_tiktoken_and_tokenizers_counts_match_for_same_vocabulary(spark):
    texts = [None, "", "Hello world", "<|endoftext|> é😀\n\n  x", "word " * 30_000]
    docs = documents(spark, list(enumerate(texts))).coalesce(1)
    tiktoken_counts, hf_counts, sentencepiece_counts = (
        collect_rows(
            count_tokens(docs, f"{os.environ['TOKENIZER_DIR']}/{name}"),
            "doc_id",
            "tokens",
        )
        for name in (
            "byte_bpe_50k.tiktoken",
            "byte_bpe_50k.json",
            "piece_bpe_32k.model",
        )
    )
    assert tiktoken_counts == hf_counts
    assert tiktoken_counts[:3] == sentencepiece_counts[:3] == [(0, 0), (1, 0), (2, 2)]


def test_counts_tokens_in_very_long_whitespace_run(spark):
    docs = documents(spark, [(1, " " * 1_200_000 + "x")])
    [row] = count_tokens(
        docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    ).collect()
    assert row.tokens == 1_200_000 and row.tokenizer.startswith("byte_bpe_50k@")


def test_counts_match_unchunked_encoding_for_long_texts_with_no_or_mixed_whitespace(
    spark,
):
    rng = random.Random(0)
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    csv_text = ",".join(rng.choices(["alpha", "12.5", "it's", "é", "beta"], k=110_000))
    whitespace_text = "".join(
        rng.choices([*"  \n\t\x1c\x85\u00a0a1.", "'s"], k=120_000)
    )
    docs = documents(spark, enumerate([csv_text, whitespace_text])).coalesce(1)
    hf_tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    sp_tokenizer = SentencePieceProcessor(
        model_file=f"{tokenizer_dir}/piece_bpe_32k.model"
    )
    names = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"
    for name, tokenizer in zip(names, (hf_tokenizer, hf_tokenizer, sp_tokenizer)):
        expected = [
            (n, len(tokenizer.encode(text)))
            for n, text in enumerate([csv_text, whitespace_text])
        ]
        assert (
            collect_rows(
                count_tokens(docs, f"{tokenizer_dir}/{name}"), "doc_id", "tokens"
            )
            == expected
        )


def test_small_batch_scans_only_part_of_the_journal(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    for crawl in range(3):
        ids = range(1000 * crawl, 1000 * crawl + 1000)
        ledger.commit(
            f"crawl {crawl}", counts(spark, *((n, "web", "en", "v1", 5) for n in ids))
        )
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        updated_ids_df = make_df(spark, "doc_id long", [(1500,), (1501,)])
        existing_df = token_ledger._entries_for_documents(
            ledger._journal(ledger._state()), updated_ids_df
        )
        assert (
            len(existing_df.collect()) == 2
            and rows_scanned(existing_df, "sign") == 1000
        )
