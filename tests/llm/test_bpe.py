"""Test BPE encoding and decoding against the tokenizers library. All texts are synthetic."""

import json
import os
import random
import struct
import sys
from base64 import b64decode, b64encode
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from shelfscope.llm import bpe
from shelfscope.llm.pieces import PreTokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import make_df, physical_plan, collect_rows

SPECIAL_TOKEN = "<|endoftext|>"
SPLITTER = PreTokenizer()
# Pre-tokenization regex used with the public rank files.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXT_FRAGMENTS = [
    *"  \n\t'stdmvelrS1٣.é海 \x1c\x85́😀",
    "'ll",
    "'re",
    SPECIAL_TOKEN,
    "<|",
    "aa",
    "the",
]


@pytest.fixture(scope="module")
def file():
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


@pytest.fixture(scope="module")
def vocabulary(file):
    return bpe.Vocabulary.read(file)


@pytest.fixture(scope="module")
def library(file):
    return Tokenizer.from_file(file)


def assert_same_splits(tokenizer, texts):
    counts, pieces = SPLITTER.split(pa.array(texts, pa.string()))
    spans = [tokenizer.pre_tokenizer.pre_tokenize_str(text or "") for text in texts]
    assert counts.tolist() == list(map(len, spans))
    expected = [
        text[a:b].encode()
        for text, text_spans in zip(texts, spans)
        for _, (a, b) in text_spans
    ]
    assert pieces.to_pylist() == expected


@settings(max_examples=400)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=5
    )
)
def test_pre_tokenizer_matches_reference(library, texts):
    assert_same_splits(library, texts)


def test_pre_tokenizer_matches_reference_on_assigned_unicode_planes(library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    assert_same_splits(
        library, ["".join(map(chr, code_points)), "a".join(map(chr, code_points[::7]))]
    )


@pytest.mark.parametrize("block_bytes", [1, bpe.BLOCK_BYTES])
def test_encode_matches_reference_and_round_trips(
    spark, vocabulary, library, block_bytes
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        SPECIAL_TOKEN,
        f" {SPECIAL_TOKEN}{SPECIAL_TOKEN}'s ",
        "a" * 9,
        "=" * 77,
        "0" * 33,
        "ab" * 20,
    ]
    texts += ["".join(rng.choices(TEXT_FRAGMENTS, k=40)) for _ in range(200)]
    texts += [
        "z" * 200_001,
        " " * 150_000 + "x",
        " ".join(generate_words(1, 250_000)),
        texts[7],
    ]
    docs = (
        documents(spark, enumerate(texts))
        .coalesce(1)
        .withColumn("token_ids", lit("old"))
    )
    result = bpe.decode(bpe.encode(docs, vocabulary, block_bytes), vocabulary)
    assert result.columns == [
        *docs.columns,
        "decoded",
    ] and "Exchange" not in physical_plan(result)
    assert collect_rows(result, "doc_id", "token_ids", "decoded") == [
        (n, library.encode(text or "", add_special_tokens=False).ids, text or "")
        for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize("skip_special", [False, True])
def test_decode_matches_reference_for_arbitrary_ids(
    spark, vocabulary, library, skip_special
):
    rng = random.Random(2)
    candidate_ids = [*range(94, 256), 50256, 60_000, 1234]
    rows = list(enumerate(rng.choices(candidate_ids, k=n % 9) for n in range(300)))
    df = make_df(spark, "n int, token_ids array<int>", rows)
    decoded = collect_rows(bpe.decode(df, vocabulary, skip_special), "n", "decoded")
    assert decoded == [(n, library.decode(ids, skip_special)) for n, ids in rows]


def test_handles_nulls_invalid_utf8_and_empty_input(spark, vocabulary):
    invalid_ids_df = make_df(
        spark, "token_ids array<int>", [(None,), ([None, -1, 64],)]
    )
    assert collect_rows(bpe.decode(invalid_ids_df, vocabulary), "decoded") == [
        ("",),
        ("a",),
    ]
    invalid_utf8_df = bpe.encode(
        spark.sql("SELECT string(X'61FF') AS text"), vocabulary
    )
    assert collect_rows(bpe.decode(invalid_utf8_df, vocabulary), "decoded") == [("a�",)]
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_encode_and_decode_packs_ids_in_single_udf_pass(spark, vocabulary):
    docs = documents(spark, enumerate([f"a{SPECIAL_TOKEN}", None, "b"])).withColumn(
        "decoded", lit(0)
    )
    result = bpe.encode_and_decode(docs.coalesce(1), vocabulary)
    assert physical_plan(result).count("ArrowEvalPython") == 1
    assert collect_rows(result, "doc_id", "row", "packed_ids", "decoded") == [
        (0, "row", struct.pack("<2I", 64, 50256), f"a{SPECIAL_TOKEN}"),
        (1, "row", b"", ""),
        (2, "row", struct.pack("<I", 65), "b"),
    ]


def test_read_rejects_incompatible_vocabularies(file, tmp_path):
    with pytest.raises(ValueError, match="normalizer"):
        bpe.Vocabulary.read(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    with open(file, encoding="utf-8") as config_file:
        config = json.load(config_file)
    config["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="comes before"):
        bpe.Vocabulary.read(f"{tmp_path}/reversed.json")


def test_read_ranks_recovers_same_merges_as_json_vocabulary(file, vocabulary):
    from_ranks = bpe.Vocabulary.read_ranks(
        file.replace(".json", ".tiktoken"), {SPECIAL_TOKEN: 50256}
    )
    assert from_ranks.merges.tolist() == vocabulary.merges.tolist()
    assert from_ranks.byte_ids.tolist() == vocabulary.byte_ids.tolist()
    assert (from_ranks.spellings, from_ranks.special_ids) == (
        vocabulary.spellings,
        vocabulary.special_ids,
    )


def test_multilingual_rank_file_encoding_matches_tiktoken(spark):
    file = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    lines = map(bytes.split, Path(file).read_bytes().splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        "many", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rng = random.Random(3)
    tokens = [token.decode(errors="ignore") for token in ranks]
    texts = [
        *EDGE_CASE_TEXTS,
        SPECIAL_TOKEN,
        "\n".join(tokens),
        "".join(tokens),
        "я" * 1001,
    ]
    texts += [
        "".join(rng.choices(fragments, k=40))
        for fragments in (tokens, TEXT_FRAGMENTS)
        for _ in range(200)
    ]
    vocabulary = bpe.Vocabulary.read_ranks(file)
    docs = documents(spark, enumerate(texts))
    result = bpe.decode(bpe.encode(docs.coalesce(1), vocabulary), vocabulary)
    assert collect_rows(result, "doc_id", "token_ids", "decoded") == [
        (n, reference.encode_ordinary(text or ""), text or "")
        for n, text in enumerate(texts)
    ]


def test_read_ranks_rejects_unreachable_tokens_and_special_id_collisions(tmp_path):
    tokens = [*(bytes([byte]) for byte in range(256)), b"abc", b"ab"]
    file = tmp_path / "ranks"
    file.write_bytes(
        b"".join(b"%s %d\n" % (b64encode(t), n) for n, t in enumerate(tokens))
    )
    with pytest.raises(ValueError, match="no merge"):
        bpe.Vocabulary.read_ranks(str(file))
    with pytest.raises(ValueError, match="one id"):
        bpe.Vocabulary.read_ranks(str(file), {SPECIAL_TOKEN: 7})
