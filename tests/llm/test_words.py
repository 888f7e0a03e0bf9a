import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfscope.llm.batches import slices_by_bytes, runs
from shelfscope.llm.ngram_tables import decode, encode
from shelfscope.llm.words import CASELESS_NO_PUNCTUATION, CASELESS, Words, ngram_hashes
from tests.llm.corpus import EDGE_CASE_TEXTS, split_words


@settings(max_examples=200)
@given(
    st.lists(
        st.one_of(
            st.sampled_from(EDGE_CASE_TEXTS), st.text("ab \n\x0bé\x00"), st.text()
        )
    )
)
def test_splits_words_and_hashes_match_only_for_equal_words(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert [
        words.raw[start:end].decode() for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(expected))
        == len(set(words.hashes))
        == len(set(zip(expected, words.hashes)))
    )


def test_case_folding_applies_only_to_ascii():
    assert len(set(Words(pa.array(["Abc aBC É é"]), CASELESS).hashes)) == 3
    assert (
        len(set(Words(pa.array(["Abc, (abc)!"]), CASELESS_NO_PUNCTUATION).hashes)) == 1
    )


@settings(max_examples=200)
@given(st.lists(st.sampled_from("ab"), max_size=80), st.integers(1, 50))
def test_ngram_hashes_match_only_for_equal_ngrams(letters, length):
    hashes = ngram_hashes(Words(pa.array([" ".join(letters)])).hashes, length)
    ngrams = [tuple(letters[i : i + length]) for i in range(len(letters) - length + 1)]
    assert len(hashes) == len(ngrams)
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


@settings(max_examples=100)
@given(st.lists(st.lists(st.integers(0, 2**64 - 1)), min_size=1))
def test_integer_encoding_round_trips(rows):
    values = np.array([value for row in rows for value in row], np.uint64)
    encoded = encode(values, np.array([len(row) for row in rows]))
    assert decode(encoded).tolist() == values.tolist()
    assert decode(encoded[len(rows) - 1 :]).tolist() == rows[-1]


def test_slicing_by_bytes_does_not_split_texts():
    texts = pa.array(["aaa", None, "b" * 50, "c", "d"])
    slices = [texts[row_slice].to_pylist() for row_slice in slices_by_bytes(texts, 10)]
    assert slices[:2] == [["aaa", None], ["b" * 50, "c"]]


def test_groups_consecutive_equal_keys_across_batches():
    batches = [pa.record_batch({"k": keys}) for keys in ([1, 2], [2], [2, 3])]
    sizes = [(key, sum(map(len, rows))) for key, rows in runs(batches, "k")]
    assert sizes == [(1, 1), (2, 3), (3, 1)]
