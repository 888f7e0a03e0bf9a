"""Shuffle-free byte-level BPE encoding and decoding. Encoding uses an index of pair occurrences.

Instead of merging one text at a time, a task concatenates the distinct pre-tokenized pieces of its
partition and indexes the positions of every mergeable symbol pair. Ranks with indexed positions are
active and are applied in ascending order, each to all its positions in one step, after which only
the adjacent pairs are reindexed. Large partitions are processed in blocks of whole texts, which
bounds task memory without affecting the result.
"""

from __future__ import annotations

import heapq
import json
from base64 import b64decode
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8, struct

from shelfscope.llm.batches import (
    texts_to_buffer,
    slices_by_bytes,
    list_offsets,
    build_list_array,
    column_to_numpy,
    counts_to_offsets,
    concat_ranges,
    find_run_starts,
    buffer_to_texts,
)
from shelfscope.llm.documents import nondeterministic_arrow_udf
from shelfscope.llm.pieces import PreTokenizer

BLOCK_BYTES = 2**23

# Bytes that map to themselves in a vocabulary file; the rest map to code points from 256 upward.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Vocabulary file settings that would change the tokenization and must therefore be disabled.
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_SPECIAL_OPTIONS = ("single_word", "lstrip", "rstrip")

_GAP, _MERGED_AWAY = -1, -2
_STEP_SYMBOLS = 2**20


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary, serialized to executors with each task."""

    spellings: pa.Array
    """The bytes of each token, indexed by token id."""

    byte_ids: np.ndarray
    merges: np.ndarray
    """The left, right and merged token ids for each merge rank."""

    special_ids: dict[bytes, int]

    @staticmethod
    def read(path: str) -> Vocabulary:
        """Read a ``tokenizers`` JSON file, raising ValueError unless it is plain byte-level BPE."""
        config = json.loads(Path(path).read_bytes())
        if unsupported := _find_unsupported_settings(config):
            raise ValueError(
                f"{path} is no plain byte-level BPE: see its {', '.join(unsupported)}"
            )
        token_to_id = config["model"]["vocab"]
        unprintable = [byte for byte in range(256) if byte not in _PRINTABLE]
        byte_decoder = dict(zip(_PRINTABLE, _PRINTABLE)) | dict(
            enumerate(unprintable, 256)
        )
        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {token_id: text for text, token_id in special_ids.items()}
        for token, token_id in token_to_id.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = token.translate(byte_decoder).encode("latin-1")
        return Vocabulary(
            pa.array(
                [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)],
                pa.large_binary(),
            ),
            np.array(
                [
                    token_to_id[chr(code)]
                    for code in sorted(byte_decoder, key=byte_decoder.get)
                ],
                np.int32,
            ),
            _build_merge_table(config["model"]["merges"], token_to_id),
            special_ids,
        )

    @staticmethod
    def read_ranks(
        path: str, special_tokens: Mapping[str, int] | None = None
    ) -> Vocabulary:
        """Read a ``tiktoken`` rank file that assumes the same pre-tokenization as :mod:`pieces`.

        Rank files list no merges, so each token's merge is recovered by encoding it with the lower
        ranks. They also have no special tokens; ``special_tokens`` adds them under unused ids.
        """
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        ranks = {b64decode(token): int(rank) for token, rank in lines}
        special_ids = {
            text.encode(): token_id for text, token_id in (special_tokens or {}).items()
        }
        id_to_bytes = {
            token_id: text for text, token_id in [*ranks.items(), *special_ids.items()]
        }
        if len(id_to_bytes) < len(ranks) + len(special_ids):
            raise ValueError(
                f"with its special tokens, {path} has two tokens under one id"
            )
        merged = sorted((token for token in ranks if len(token) > 1), key=ranks.get)
        return Vocabulary(
            pa.array(
                [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)],
                pa.large_binary(),
            ),
            np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            np.array(
                [_recover_merge(token, ranks) for token in merged], np.int32
            ).reshape(-1, 3),
            special_ids,
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column, with no added tokens, truncation or padding.

    Special token strings map to their ids. Null and empty texts produce no tokens, and invalid
    UTF-8 is treated as U+FFFD. Only ``text`` is read, so duplicate rows get the same ids. When
    pairs of the same rank overlap, the leftmost is merged. Empty input returns an empty DataFrame.
    """
    encode_udf = nondeterministic_arrow_udf(
        _make_encoder(vocabulary, block_bytes), "array<int>"
    )
    return docs.withColumn("token_ids", encode_udf(make_valid_utf8("text")))


def decode(
    df: DataFrame, vocabulary: Vocabulary, skip_special: bool = False
) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column.

    Null and unknown ids are skipped, and a null list decodes to an empty string. An incomplete
    UTF-8 character, as a truncated list may contain, is replaced with U+FFFD.
    """
    skipped_ids = list(vocabulary.special_ids.values()) if skip_special else []

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_ids in batches:
            slice_starts = find_run_starts(list_offsets(token_ids)[1:] // _STEP_SYMBOLS)
            for start, end in pairwise([*slice_starts, len(token_ids)]):
                yield _decode_tokens(
                    token_ids[start:end], vocabulary.spellings, skipped_ids
                )

    return df.withColumn(
        "decoded", nondeterministic_arrow_udf(decode_batches, "string")("token_ids")
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass, to verify shards as they are built.

    Adds ``packed_ids``, the little-endian unsigned 32-bit integers that training loaders
    memory-map, and ``decoded``, the text that they decode to.
    """
    encoder = _make_encoder(vocabulary, BLOCK_BYTES)

    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in encoder(batches):
            packed = buffer_to_texts(
                column_to_numpy(ids.flatten()).astype("<u4"), 4 * list_offsets(ids)
            )
            fields = [
                packed.cast(pa.binary()),
                _decode_tokens(ids, vocabulary.spellings, silent=[]),
            ]
            yield pa.StructArray.from_arrays(fields, ["packed_ids", "decoded"])

    round_trip_udf = nondeterministic_arrow_udf(
        round_trip, "packed_ids binary, decoded string"
    )
    return (
        docs.drop("packed_ids", "decoded")
        .select(
            struct("*").alias("row"),
            round_trip_udf(make_valid_utf8("text")).alias("trip"),
        )
        .select("row.*", "trip.*")
    )


def _decode_tokens(
    token_ids: pa.Array, token_bytes: pa.Array, silent: list[int]
) -> pa.Array:
    ids = column_to_numpy(token_ids.flatten().fill_null(-1))
    is_skipped = (ids < 0) | (ids >= len(token_bytes)) | np.isin(ids, silent)
    data, offsets = texts_to_buffer(token_bytes.take(pa.array(ids, mask=is_skipped)))
    spans = pairwise(offsets[list_offsets(token_ids)].tolist())
    return pa.array(
        [data[start:end].decode(errors="replace") for start, end in spans], pa.string()
    )


def _make_encoder(
    vocabulary: Vocabulary, block_bytes: int
) -> Callable[[Iterator], Iterator]:
    pre_tokenizer = PreTokenizer(vocabulary.special_ids)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in _blocks(batches, block_bytes):
            yield from _encode_block(block, pre_tokenizer, vocabulary)

    return encode_batches


class _PairIndex:
    """A linked list of symbols, with the positions of all mergeable pairs indexed by rank.

    Uses lazy deletion: a stale position stays in the index until its rank is applied.
    """

    def __init__(self, symbols: np.ndarray, merges: np.ndarray):
        self._symbols, self._merges = symbols, merges
        self._next = np.arange(1, len(symbols) + 1, dtype=np.int32)
        self._previous = self._next - 2
        pairs = _pair_keys(merges[:, 0], merges[:, 1])
        self._ranks = np.argsort(pairs)
        self._pairs = np.append(pairs[self._ranks], np.iinfo(np.int64).max)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        for start in range(0, len(symbols) - 1, _STEP_SYMBOLS):
            end = min(start + _STEP_SYMBOLS, len(symbols) - 1)
            self._list_pairs(np.arange(start, end, dtype=np.int32))

    def merge_all(self) -> None:
        """Apply all merges in place, writing each merged token at its left symbol's position."""
        symbols, next_pos = self._symbols, self._next
        while self._active:
            rank = heapq.heappop(self._active)
            left, right, merged = self._merges[rank]
            positions = np.concatenate(self._positions.pop(rank))
            positions = positions[symbols[positions] == left]
            positions = positions[symbols[next_pos[positions]] == right]
            if left == right:
                positions = self._without_overlaps(np.unique(positions))
            if len(positions):
                symbols[positions], symbols[next_pos[positions]] = merged, _MERGED_AWAY
                next_pos[positions] = next_pos[next_pos[positions]]
                self._previous[next_pos[positions]] = positions
                self._list_pairs(np.concatenate([self._previous[positions], positions]))

    def _list_pairs(self, positions: np.ndarray) -> None:
        pairs = _pair_keys(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        pair_indices = self._pairs.searchsorted(pairs)
        is_mergeable = self._pairs[pair_indices] == pairs
        ranks = self._ranks[pair_indices[is_mergeable]]
        order = np.argsort(ranks, kind="stable")
        positions = positions[is_mergeable][order]
        ranks = ranks[order]
        starts = find_run_starts(ranks)
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), len(positions)])
        ):
            if rank not in self._positions:
                heapq.heappush(self._active, rank)
            self._positions.setdefault(rank, []).append(positions[start:end])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of equal symbols, starting with the leftmost."""
        indices = np.arange(len(positions))
        is_run_start = self._previous[positions] != np.roll(positions, 1)
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _blocks(batches: Iterable[pa.Array], block_bytes: int) -> Iterator[list[pa.Array]]:
    """Group consecutive slices of whole texts, yielding a block once it reaches ``block_bytes``."""
    block, size = [], 0
    for texts in batches:
        for row_slice in slices_by_bytes(texts):
            block.append(texts[row_slice])
            size += block[-1].nbytes
            if size >= block_bytes:
                yield block
                block, size = [], 0
    if block:
        yield block


def _encode_block(
    block: list[pa.Array], pre_tokenizer: PreTokenizer, vocabulary: Vocabulary
) -> Iterator[pa.Array]:
    """Yield the token ids of each slice's texts, tokenizing each distinct piece once per block."""
    slices = [
        (counts, *_deduplicate_pieces(pieces))
        for counts, pieces in map(pre_tokenizer.split, block)
    ]
    block_indices, unique_pieces = _deduplicate_pieces(
        pa.concat_arrays([pieces for _, _, pieces in slices])
    )
    tokens, starts, lengths = _tokenize_pieces(unique_pieces, vocabulary)
    for piece_counts, slice_indices, pieces in slices:
        piece_ids = block_indices[slice_indices]
        block_indices = block_indices[len(pieces) :]
        token_counts = np.diff(
            counts_to_offsets(lengths[piece_ids])[counts_to_offsets(piece_counts)]
        )
        yield build_list_array(
            token_counts, tokens[concat_ranges(starts[piece_ids], lengths[piece_ids])]
        )


def _deduplicate_pieces(pieces: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode the pieces, returning the indices and the distinct pieces."""
    encoded = pc.dictionary_encode(pieces, memory_pool=pa.system_memory_pool())
    return column_to_numpy(encoded.indices), encoded.dictionary


def _tokenize_pieces(
    pieces: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, ...]:
    """Return a flat array of all pieces' tokens, with each piece's start offset and token count."""
    data, offsets = texts_to_buffer(pieces)
    symbols = np.insert(
        vocabulary.byte_ids[np.frombuffer(data, np.uint8)], offsets, _GAP
    )
    _PairIndex(symbols, vocabulary.merges).merge_all()
    tokens = symbols[symbols != _MERGED_AWAY]
    boundaries = np.flatnonzero(tokens == _GAP)
    starts = boundaries[:-1] + 1
    lengths = np.diff(boundaries) - 1

    special_indices = pc.index_in(
        pieces, pa.array(list(vocabulary.special_ids), pieces.type)
    )
    is_special = column_to_numpy(special_indices.is_valid())
    special_ids = np.array(list(vocabulary.special_ids.values()), np.int32)
    tokens[starts[is_special]], lengths[is_special] = (
        special_ids[column_to_numpy(special_indices.drop_null())],
        1,
    )
    return tokens, starts, lengths


def _find_unsupported_settings(config: dict) -> list[str]:
    """Return the names of the tokenizer settings that this encoder does not support."""
    pre_tokenizer_config = config.get("pre_tokenizer") or {}
    checks = {
        "model": config["model"].get("type", "BPE") != "BPE",
        "normalizer": config.get("normalizer"),
        "pre_tokenizer": pre_tokenizer_config.get("type") != "ByteLevel",
        "add_prefix_space": pre_tokenizer_config.get("add_prefix_space"),
        "use_regex": not pre_tokenizer_config.get("use_regex", True),
    }
    checks |= {name: config["model"].get(name) for name in _MODEL_OPTIONS}
    checks |= {
        name: any(t[name] for t in config["added_tokens"]) for name in _SPECIAL_OPTIONS
    }
    return [name for name, is_unsupported in checks.items() if is_unsupported]


def _recover_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int, int]:
    """Recover a token's ``(left, right, merged)`` ranks by encoding it with lower ranks only."""
    parts = [bytes([byte]) for byte in token]
    token_rank = ranks[token]
    while len(parts) > 2:
        rank, i = min(
            (ranks.get(a + b, token_rank), i)
            for i, (a, b) in enumerate(pairwise(parts))
        )
        if rank >= token_rank:
            raise ValueError(f"the token {token!r} is no merge of two with lower ranks")
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return ranks[parts[0]], ranks[parts[1]], token_rank


def _build_merge_table(
    merges: list[str | list[str]], token_to_id: dict[str, int]
) -> np.ndarray:
    """Build the table of ``(left, right, merged)`` token ids and validate the merge order.

    Ranks can only be applied sequentially if no merge produces an input of an earlier one.
    """
    pairs = (merge.split(" ") if isinstance(merge, str) else merge for merge in merges)
    table = np.array(
        [(token_to_id[a], token_to_id[b], token_to_id[a + b]) for a, b in pairs],
        np.int32,
    ).reshape(-1, 3)
    ranks = np.arange(len(table))
    last_producer_rank = np.full(max(token_to_id.values()) + 1, -1)
    np.maximum.at(last_producer_rank, table[:, 2], ranks)
    if (last_producer_rank[table[:, :2]] >= ranks[:, None]).any():
        raise ValueError(
            "a merge of the vocabulary comes before one that makes its part"
        )
    return table
