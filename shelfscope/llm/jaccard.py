"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets.
2. Apply prefix filtering (Bayardo, Ma and Srikant, 2007): similar sets must share one of their
   rarest shingles. Sets that do form candidate groups, and most sets belong to none.
3. Split each candidate group into size bands, as similar sets have similar sizes. Split each band
   into tiles that fit in one task and do not exceed one task's share of the total work.
4. Within a tile, hash each set into a bitmap. The Hamming distance between two bitmaps gives an
   upper bound on the overlap (Sandes, Teodoro and Melo, 2020), and only pairs that pass this filter
   have their sorted arrays intersected. When a large band needs a grid of tiles, only the bitmaps
   are replicated across the grid, and the sets are fetched for the remaining candidate pairs.

Grouping skips pairs that are already known to be connected, so a large group of near-duplicates
costs about one intersection per member. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log,
    posexplode,
    row_number,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfscope.graph.components import connected_components
from shelfscope.llm.batches import (
    Batches,
    list_offsets,
    build_list_array,
    column_to_numpy,
    counts_to_offsets,
    concat_ranges,
    runs,
    split_text_batches,
)
from shelfscope.llm.documents import filter_by_keys, keyed_rows, keyed_texts
from shelfscope.llm.words import CASELESS, Words, combine_hashes, ngram_hashes
from shelfscope.plans.joins import lookup
from shelfscope.plans.scratch import (
    materialize_and_clean_up,
    materialize,
    materialize_with_count,
    materialize_with_metric,
)
from shelfscope.session import get_shuffle_partitions

# Prefix filtering is exact under any global shingle ordering. The quarter of shingles with hashes
# below this value sort first, by corpus frequency, and the rest follow, by hash.
_COUNTED_HASH_THRESHOLD = -(2**62)
# Fixed overhead of each tile member, added to its shingle count.
_MEMBER_WEIGHT = 100
# About 1/_SHARED_PART of a tile is replicated to every tile in its band to connect them.
_SHARED_PART = 32
# Minimum members per tile when splitting only for parallelism, so that a few are still replicated.
_MIN_MEMBERS = 4 * _SHARED_PART

_SKETCH_SCHEMA = "doc_id long, key long, size long, counted long, fingerprint binary, lowest array<long>"
_SIZE_SORT_KEYS = [("size", "ascending"), ("key", "ascending")]
_SIGNATURE_SCHEMA = "key long, size long, bitmap array<long>"
_TILE_SCHEMA = pa.schema(
    {
        "tile": "int64",
        "key": "int64",
        "label": "int64",
        "indexed": "bool",
        "side": "int32",
    }
)
_LINK_SCHEMA = pa.schema(
    {"source": pa.int64(), "target": pa.int64(), "similarity": pa.float64()}
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose Jaccard similarity is at least ``threshold``.

    A shingle is ``shingle_words`` consecutive words, with ASCII letters lowercased. A shorter text
    is a single shingle, and a text with no words matches nothing. ``tile_shingles`` limits the
    number of shingles or links per task and does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tile_shingles: int = 500_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be in (0, 1]"
            )

    def ratio(self) -> tuple[int, int]:
        """Return the threshold as an integer ratio, so that pairs exactly at it always match."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def find_similarity_groups(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``key``, ``n_shingles``, ``component_id`` and ``is_first`` for each row.

    ``component_id`` is the smallest id in the connected component, and ``is_first`` flags the
    document with that id. Duplicate rows are preserved. Rows with a null id are matched as usual
    and sort last in their group. Texts are never truncated, and empty input produces empty
    output.
    """

    def build_groups() -> DataFrame:
        members, bands, texts = _prepare_join_inputs(docs, likeness)
        labels = _compute_components(bands, texts, likeness).withColumnRenamed(
            "node", "set_key"
        )
        labelled = materialize(
            lookup(members, labels, "set_key", "left").selectExpr(
                "doc_id", "key", "size", "coalesce(label, set_key) AS label"
            ),
            "labelled",
        )
        first_doc = expr("min(struct(doc_id IS NULL, doc_id, key)) AS first")
        return lookup(
            labelled, labelled.groupBy("label").agg(first_doc), "label"
        ).selectExpr(
            "doc_id",
            "key",
            "size AS n_shingles",
            "first.doc_id AS component_id",
            "key = first.key AS is_first",
        )

    return materialize_and_clean_up(docs.sparkSession, build_groups, "groups")


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group of near-duplicates.

    Ties between rows with the same id and text are broken by the JSON encoding of their other
    columns. Each task deduplicates them before the shuffle, so any number of copies is supported.
    """
    duplicate_keys = materialize(
        find_similarity_groups(docs, likeness)
        .groupBy("key", "is_first")
        .count()
        .where("count > 1 OR NOT is_first"),
        "contested",
    )
    rows = keyed_rows(docs)
    key_window = Window.partitionBy("key").orderBy(
        to_json(col("row").dropFields("text"))
    )
    tied_rows = filter_by_keys(rows, duplicate_keys.where("is_first"))
    deduplicated = (
        tied_rows.withColumn("copy", row_number().over(key_window))
        .where("copy = 1")
        .drop("copy")
    )
    return (
        filter_by_keys(rows, duplicate_keys, "left_anti")
        .union(deduplicated)
        .select("row.*")
    )


def find_similar_pairs(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar set pairs ``(source, target, similarity)`` and a ``(doc_id, set_key)`` map.

    Documents with identical sets share a ``set_key`` and are not paired with each other.
    """
    members, bands, texts = _prepare_join_inputs(docs, likeness)
    unresolved = bands.selectExpr("*", "key AS label", "true AS open")
    links = _links(
        _build_candidate_tiles(unresolved, texts, likeness),
        texts,
        likeness,
        spanning=False,
    )
    return links.distinct(), members.select("doc_id", "set_key")


def _prepare_join_inputs(
    docs: DataFrame, likeness: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the document-to-set mapping, the band assignments, and one text per banded set."""
    texts = keyed_texts(docs)
    sketch_fn = partial(_compute_sketches, likeness=likeness)
    sketches = materialize(texts.mapInArrow(sketch_fn, _SKETCH_SCHEMA), "sketches")
    set_keys = sketches.groupBy("fingerprint").agg(F.min("key").alias("set_key"))
    members = materialize(
        lookup(sketches.drop("lowest"), set_keys, "fingerprint").selectExpr(
            "doc_id", "key", "size", "IF(size = 0, key, set_key) AS set_key"
        ),
        "members",
    )
    bands = materialize_and_clean_up(
        docs.sparkSession,
        lambda: _build_size_bands(_find_shared_prefixes(sketches, likeness), likeness),
        "bands",
    )
    candidate_texts = (
        filter_by_keys(texts, bands).drop("doc_id").dropDuplicates(["key"])
    )
    return members, bands, materialize(candidate_texts, "texts")


def _find_shared_prefixes(sketches: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return the shingles in each set's prefix that also occur in another set.

    The smaller set of a pair allows fewer unmatched shingles, so a shorter ``indexed`` prefix suffices.
    """
    distinct_sets = materialize(
        sketches.selectExpr(
            "*", "row_number() OVER (PARTITION BY fingerprint ORDER BY key) AS n"
        )
        .where("n = 1")
        .select("key", "size", "counted", "lowest"),
        "sets",
    )
    shingles = distinct_sets.select("key", explode("lowest").alias("shingle"))
    shared_shingles = materialize(
        shingles.groupBy("shingle").count().where("count > 1"), "shared"
    )
    frequency_sql = f"IF(shingle < {_COUNTED_HASH_THRESHOLD}L, count, {2**63 - 1}L)"
    ranked = (
        lookup(shingles, shared_shingles, "shingle")
        # A task holds about one shingle per set, so partial aggregation would only add shuffle bytes.
        .repartition("key")
        .groupBy("key")
        .agg(
            expr(
                f"sort_array(collect_list(struct({frequency_sql}, shingle))).shingle AS shared"
            ),
            expr(f"count_if(shingle < {_COUNTED_HASH_THRESHOLD}L) AS counted_shared"),
        )
    )
    probe_length, index_length = _prefix_lengths(col("size"), likeness)
    unique_count = col("counted") - col("counted_shared")
    shared_prefix = F.slice(
        "shared", 1, greatest(probe_length - unique_count, lit(0)).cast("int")
    )
    prefixes = ranked.join(distinct_sets.drop("lowest"), "key").select(
        "key",
        "size",
        (index_length - unique_count).alias("room"),
        posexplode(shared_prefix).alias("n", "shingle"),
    )
    return materialize(
        prefixes.selectExpr("key", "size", "shingle", "n < room AS indexed"), "prefixes"
    )


def _prefix_lengths(size: Column, likeness: SimilarityConfig) -> tuple[Column, Column]:
    """Return the prefix lengths (max unmatched shingles + 1) for any set and for the smaller of a pair."""
    numerator, denominator = likeness.ratio()
    scaled_slack = size * (denominator - numerator)
    return (
        floor(scaled_slack / denominator) + 1,
        floor(scaled_slack / (denominator + numerator)) + 1,
    )


def _build_size_bands(prefixes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Split candidate groups into size bands, each also including the next larger band's sets.

    A candidate group covers all shingles with the same smallest indexing set key, so two long
    near-duplicates are compared once rather than once per shingle.
    """
    numerator, denominator = likeness.ratio()
    shingle_stats = (
        prefixes.where("indexed")
        .groupBy("shingle")
        .agg(
            F.min("key").alias("home"),
            F.min("size").alias("least"),
            F.max("size").alias("most"),
        )
    )
    # Widen the bands slightly so that rounding never splits a pair.
    band_index = floor(log("size") / math.log(1.0001 * denominator / numerator))
    assignments, doubled_weight = materialize_with_metric(
        lookup(prefixes, shingle_stats, "shingle")
        .where(f"size >= least AND size * {numerator} <= most * {denominator}")
        .groupBy("home", "key", "size")
        .agg(F.max("indexed").alias("indexed"))
        .withColumn("down", explode(lit([0, 1])))
        .select(
            xxhash64("home", band_index - col("down")).alias("band"),
            "key",
            expr("indexed AND down = 0 AS indexed"),
            (col("size") + _MEMBER_WEIGHT).alias("weight"),
        ),
        "placed",
        "coalesce(sum(weight), 0)",
    )
    weight_per_task = doubled_weight / 2 / get_shuffle_partitions(prefixes.sparkSession)
    candidate_bands = (
        assignments.groupBy("band")
        .agg(
            expr("max(indexed) AND count(*) > 1 AS useful"),
            _chunk_count("true", weight_per_task, likeness).alias("chunks"),
        )
        .where("useful")
    )
    return lookup(assignments, candidate_bands.drop("useful"), "band")


def _chunk_count(where: str, share: float, likeness: SimilarityConfig) -> Column:
    """Count the chunks needed for sets matching ``where`` to fit a task and its weight ``share``."""
    weight_sql = f"sum(IF({where}, weight, 0))"
    balanced_chunks_sql = f"least(ceil({weight_sql} / {int(share) + 1}), count_if({where}) div {_MIN_MEMBERS})"
    return expr(
        f"greatest(ceil({weight_sql} / {likeness.tile_shingles}), {balanced_chunks_sql})"
    )


def _compute_components(
    bands: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the connected components of the linked sets as ``(node, label)``.

    Diagonal tiles fully resolve a small band and connect most of a large one. Only the sets outside
    a band's largest component then need to be compared with all the others.
    """
    find_components = partial(connected_components, task_edges=likeness.tile_shingles)
    links = materialize(
        _links(_build_diagonal_tiles(bands), texts, likeness, spanning=True), "links"
    )
    labels = materialize(find_components(links.drop("similarity")), "labels")
    large_bands = (
        bands.where("chunks > 1")
        .join(labels.withColumnRenamed("node", "key"), "key", "left")
        .withColumn("label", coalesce("label", "key"))
    )
    large_bands, count = materialize_with_count(large_bands, "large")
    if not count:
        return labels
    largest_components = large_bands.groupBy("band", "label").count().groupBy("band")
    largest_components = largest_components.agg(
        expr("max((count, label)).label AS largest")
    )
    unresolved = lookup(large_bands, largest_components, "band").withColumn(
        "open", expr("label <> largest")
    )
    unresolved, count = materialize_with_count(unresolved, "unsettled", "open")
    if not count:
        return labels
    tiles = _build_candidate_tiles(unresolved, texts, likeness)
    extra_links, count = materialize_with_count(
        _links(tiles, texts, likeness, spanning=True), "links"
    )
    return (
        find_components(links.union(extra_links).drop("similarity"))
        if count
        else labels
    )


def _build_diagonal_tiles(bands: DataFrame) -> DataFrame:
    """Build one tile for each chunk of a band."""
    is_replicated_sql = f"pmod(xxhash64(key, band), chunks * {_SHARED_PART}) = 0"
    chunks_sql = f"IF({is_replicated_sql}, sequence(0, chunks - 1), array(pmod(xxhash64(band, key), chunks)))"
    return bands.selectExpr("*", f"explode({chunks_sql}) AS chunk").selectExpr(
        "xxhash64(band, chunk) AS tile", "key", "key AS label", "indexed", "0 AS side"
    )


def _build_grid_tiles(bands: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Build one tile for each pair of chunks in a band where at least one has ``open`` sets.

    Smaller chunks increase replication, so they are sized to give about one tile per task.
    """
    band_areas = bands.groupBy("band").agg(
        expr("sum(IF(open, weight, 0D)) * sum(weight) AS area")
    )
    area_per_task = (
        band_areas.agg(F.sum("area")).first()[0] or 0
    ) / get_shuffle_partitions(bands.sparkSession)
    count_chunks = partial(
        _chunk_count, share=math.sqrt(area_per_task), likeness=likeness
    )
    grid_sizes = bands.groupBy("band").agg(
        count_chunks("open").alias("n"), count_chunks("NOT open").alias("m")
    )
    hash_sql = "xxhash64(band, key)"
    return (
        lookup(bands, grid_sizes.where("n > 0"), "band")
        .selectExpr(
            "*",
            f"IF(open, pmod({hash_sql}, n), n + pmod({hash_sql}, m)) AS chunk",
            "explode(sequence(0, IF(open, n + m, n) - 1)) AS other",
        )
        .selectExpr(
            "xxhash64(band, least(chunk, other), greatest(chunk, other)) AS tile",
            "key",
            "label",
            "indexed",
            "int(sign(chunk - other)) AS side",
        )
    )


def _build_candidate_tiles(
    bands: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Build tiles covering all pairs from :func:`_build_grid_tiles` that pass the bitmap filter."""
    members = texts.join(bands, "key", "left_semi")
    signatures = members.mapInArrow(
        partial(_compute_signatures, likeness=likeness), _SIGNATURE_SCHEMA
    )
    grid = _partition_by_tile(
        _build_grid_tiles(bands, likeness).join(signatures, "key")
    )
    pruned = grid.mapInArrow(
        partial(_prune_tiles, likeness=likeness), from_arrow_schema(_TILE_SCHEMA)
    )
    return materialize(pruned.distinct(), "tiles")


def _partition_by_tile(members: DataFrame) -> DataFrame:
    num_partitions = get_shuffle_partitions(members.sparkSession)
    return members.repartition(num_partitions, "tile").sortWithinPartitions("tile")


def _links(
    tiles: DataFrame, texts: DataFrame, likeness: SimilarityConfig, spanning: bool
) -> DataFrame:
    """Find the links within each tile, shuffling texts because they are smaller than shingle sets."""
    join_fn = partial(_join_tiles, likeness=likeness, spanning=spanning)
    return _partition_by_tile(tiles.join(texts, "key")).mapInArrow(
        join_fn, from_arrow_schema(_LINK_SCHEMA)
    )


def _build_shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the size of each text's shingle set, and the sets as concatenated sorted arrays."""
    words = Words(texts, CASELESS)
    ngrams = np.append(ngram_hashes(words.hashes, length), np.zeros(length, np.uint64))
    for row in np.flatnonzero((words.counts > 0) & (words.counts < length)):
        start, end = words.bounds[row : row + 2]
        ngrams[start] = ngram_hashes(words.hashes[start:end], end - start)[0]
    counts = np.maximum(words.counts - length + 1, words.counts > 0)
    shingles = ngrams[concat_ranges(words.bounds[:-1], counts)].view(np.int64)
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_distinct = np.ones(len(shingles), bool)
    is_distinct[1:] = shingles[1:] != shingles[:-1]
    is_distinct[offsets[:-1][counts > 0]] = True
    return np.diff(counts_to_offsets(is_distinct)[offsets]), shingles[is_distinct]


def _compute_sketches(batches: Batches, likeness: SimilarityConfig) -> Batches:
    """Yield each document's set size, set fingerprint and candidate prefix shingles."""
    numerator, denominator = likeness.ratio()
    for batch in split_text_batches(batches):
        sizes, shingles = _build_shingle_sets(batch["text"], likeness.shingle_words)
        offsets = counts_to_offsets(sizes)
        counted_sizes = np.diff(
            counts_to_offsets(shingles < _COUNTED_HASH_THRESHOLD)[offsets]
        )
        sketch_sizes = np.clip(
            sizes * (denominator - numerator) // denominator + 1, counted_sizes, sizes
        )
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "key": batch["key"],
                "size": sizes,
                "counted": counted_sizes,
                "fingerprint": pa.array(digests, pa.binary()),
                "lowest": build_list_array(
                    sketch_sizes, shingles[concat_ranges(offsets[:-1], sketch_sizes)]
                ),
            }
        )


def _compute_signatures(batches: Batches, likeness: SimilarityConfig) -> Batches:
    """Yield each set's bitmap, wider than in a tile because a false positive shuffles two texts.

    The width is a power of two, so the bitmap can be XOR-folded to the width of a smaller set's.
    """
    for batch in split_text_batches(batches):
        sizes, shingles = _build_shingle_sets(batch["text"], likeness.shingle_words)
        widths = 2 ** np.frexp(sizes // 16)[1].astype(np.int64)
        bitmaps = build_list_array(
            widths, _build_xor_bitmaps(sizes, shingles, widths).view(np.int64)
        )
        yield pa.record_batch({"key": batch["key"], "size": sizes, "bitmap": bitmaps})


def _prune_tiles(batches: Batches, likeness: SimilarityConfig) -> Batches:
    """Yield a tile for each pair that passes the bitmap filter, with the same id across bands.

    If there are at least as many pairs as sets involved, keep those sets in a single tile instead.
    """
    for _, tile_batches in runs(batches, "tile"):
        tile = pa.concat_batches(list(tile_batches)).sort_by(_SIZE_SORT_KEYS)
        offsets = list_offsets(tile["bitmap"])
        min_width = np.diff(offsets).min()
        segments = (
            column_to_numpy(tile["bitmap"].flatten())
            .view(np.uint64)
            .reshape(-1, min_width)
        )
        bitmaps = np.bitwise_xor.reduceat(segments, offsets[:-1] // min_width)
        is_candidate, pairs = np.zeros(len(tile), bool), []
        for left, candidates in _iter_candidate_pairs(
            tile, bitmaps, column_to_numpy(tile["label"]), likeness
        ):
            is_candidate[left] = is_candidate[candidates] = True
            pairs += [(left, right) for right in candidates[: len(tile) - len(pairs)]]
        if pairs and len(pairs) >= is_candidate.sum():
            yield tile.select(_TILE_SCHEMA.names).filter(is_candidate).cast(
                _TILE_SCHEMA
            )
        elif pairs:
            keys, labels = (
                column_to_numpy(tile[name])[np.array(pairs)]
                for name in ("key", "label")
            )
            tile_ids = combine_hashes(*keys.view(np.uint64).T).view(np.int64).repeat(2)
            indexed_and_side = np.ones(len(tile_ids), bool), np.zeros(
                len(tile_ids), np.int32
            )
            yield pa.record_batch(
                [tile_ids, keys.ravel(), labels.ravel(), *indexed_and_side],
                _TILE_SCHEMA,
            )


def _join_tiles(
    batches: Batches, likeness: SimilarityConfig, spanning: bool
) -> Batches:
    def shingle_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = build_list_array(
            *_build_shingle_sets(batch["text"], likeness.shingle_words)
        )
        return batch.drop_columns("text").append_column("shingles", shingle_sets)

    links = []
    for _, tile_batches in runs(
        map(shingle_batch, split_text_batches(batches)), "tile"
    ):
        for link in _join_tile(
            pa.concat_batches(list(tile_batches)), likeness, spanning
        ):
            links.append(link)
            if len(links) == 10_000:
                yield pa.RecordBatch.from_pylist(links, _LINK_SCHEMA)
                links = []
    yield pa.RecordBatch.from_pylist(links, _LINK_SCHEMA)


def _join_tile(
    tile: pa.RecordBatch, likeness: SimilarityConfig, spanning: bool
) -> Iterator[dict]:
    """Yield the links within a tile; if ``spanning``, only those that merge two components."""
    numerator, denominator = likeness.ratio()
    tile = tile.append_column("size", pa.array(np.diff(list_offsets(tile["shingles"]))))
    tile = tile.sort_by(_SIZE_SORT_KEYS)
    offsets = list_offsets(tile["shingles"])
    shingles = column_to_numpy(tile["shingles"].flatten())
    keys = column_to_numpy(tile["key"])
    labels = column_to_numpy(tile["label"]).copy()
    bitmaps = _build_bitmaps(np.diff(offsets), shingles)
    for left, candidates in _iter_candidate_pairs(tile, bitmaps, labels, likeness):
        left_set = shingles[offsets[left] : offsets[left + 1]]
        for right in candidates.tolist():
            if labels[right] == labels[left]:
                continue
            right_set = shingles[offsets[right] : offsets[right + 1]]
            total_size = len(left_set) + len(right_set)
            overlap = np.count_nonzero(
                right_set.take(right_set.searchsorted(left_set), mode="clip")
                == left_set
            )
            if overlap * (numerator + denominator) >= total_size * numerator:
                similarity = overlap / (total_size - overlap)
                yield {
                    "source": keys[left],
                    "target": keys[right],
                    "similarity": similarity,
                }
                if spanning:
                    labels[labels == labels[right]] = labels[left]


def _iter_candidate_pairs(
    tile: pa.RecordBatch,
    bitmaps: np.ndarray,
    labels: np.ndarray,
    likeness: SimilarityConfig,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each indexed set in a size-sorted tile with the later sets that pass the bitmap filter."""
    numerator, denominator = likeness.ratio()
    sizes = column_to_numpy(tile["size"])
    sides = column_to_numpy(tile["side"])
    range_ends = np.searchsorted(sizes, sizes * denominator // numerator, "right")
    for left in np.flatnonzero(column_to_numpy(tile["indexed"])):
        candidates = np.arange(left + 1, range_ends[left])
        candidates = candidates[
            (sides[candidates] == -sides[left]) & (labels[candidates] != labels[left])
        ]
        if not len(candidates):
            continue
        total_sizes = sizes[left] + sizes[candidates]
        distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[left]).sum(
            axis=1, dtype=np.int64
        )
        candidates = candidates[
            (total_sizes - distances) // 2 * (numerator + denominator)
            >= total_sizes * numerator
        ]
        if len(candidates):
            yield left, candidates


def _build_bitmaps(sizes: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Build a matrix of equal-width bitmaps, one row per set."""
    widths = np.full(len(sizes), int(sizes.max()) // 32 + 1)
    return _build_xor_bitmaps(sizes, shingles, widths).reshape(len(sizes), -1)


def _build_xor_bitmaps(
    sizes: np.ndarray, shingles: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Flip one bit per shingle, so Hamming distance never exceeds the symmetric difference size."""
    bitmaps = np.zeros(widths.sum(), np.uint64)
    indices = np.repeat(counts_to_offsets(widths)[:-1], sizes) + (
        shingles >> 6
    ) % np.repeat(widths, sizes)
    np.bitwise_xor.at(bitmaps, indices, np.uint64(1) << (shingles & 63).view(np.uint64))
    return bitmaps
