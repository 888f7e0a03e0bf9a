"""Fixity audits of replicated web archives with Merkle trees.

The leaves of a replica's tree hash the stored bytes of its records. Higher levels cover
progressively wider offset ranges, then a file, a bucket of files, and the root. Each replica is
hashed in place, and its tree can be persisted. Two trees are compared top-down, and only the
children of differing nodes are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    lit,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfscope.llm.batches import Batches
from shelfscope.llm.warc import (
    WINDOW_BYTES,
    Content,
    archive_files,
    record_metadata,
    iter_files,
    records,
)
from shelfscope.plans.compose import union_all
from shelfscope.plans.scratch import (
    materialize_and_clean_up,
    materialize,
    materialize_with_count,
)

RANGE_BITS = (17, 24, 63)
"""The ranges of levels 1 to 3 span 128 KB, 16 MB and a whole file."""
FILE_LEVEL = len(RANGE_BITS)
ROOT_LEVEL = FILE_LEVEL + 2
_BUCKET_DIGITS = 3

_NODE_SCHEMA = pa.schema(
    {
        "level": pa.int32(),
        "node": pa.string(),
        "parent": pa.string(),
        "digest": pa.binary(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "intact": pa.bool_(),
        "record_id": pa.string(),
        "url": pa.string(),
    }
)
_SIDES = ("primary", "replica")
# (match key, finding) rules for pairing primary and replica records, most reliable first.
_MATCH_RULES = (
    ("struct(offset, digest)", None),
    ("digest", "moved"),
    ("record_id", "altered"),
    ("offset", "altered"),
)


def build_merkle_tree(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build the Merkle tree of the archives under a directory as ``(level, node, parent, digest)``.

    Leaves also store their record's location. Corrupt byte ranges become leaves too, so every byte
    is covered. A directory without archives has no nodes, and an empty file is treated as absent.
    """
    nodes = archive_files(spark, archive_dir).mapInArrow(
        _hash_files, from_arrow_schema(_NODE_SCHEMA)
    )
    lower_levels = materialize(nodes, "tree", partition_by=["level"])
    buckets = _build_parent_nodes(lower_levels.where(col("level") == FILE_LEVEL))
    upper_levels = materialize(
        buckets.unionByName(_build_parent_nodes(buckets)), "crown"
    )
    return union_all([lower_levels, upper_levels])


def root_digest(tree: DataFrame) -> str | None:
    """Return the hex digest of the root, which covers the whole replica, or None if it is empty."""
    root = tree.where(col("level") == ROOT_LEVEL).first()
    return root["digest"].hex() if root else None


def diff_merkle_trees(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Return one row per record that differs between two trees, with its location on each side.

    The ``finding`` is ``altered``, ``missing`` from the replica, ``unexpected`` in the replica, or
    ``moved`` with identical bytes. ``primary_intact`` and ``replica_intact`` indicate which copy to
    repair from. Duplicate records within a file are matched in offset order.
    """

    def build_findings() -> DataFrame:
        unmatched_leaves = find_suspect_records(primary, replica)
        findings = []
        is_matched = col("primary").isNotNull() & col("replica").isNotNull()
        for match_key, finding in _MATCH_RULES:
            pairs = materialize(_match_leaves(unmatched_leaves, match_key), "pairs")
            if finding:
                findings.append(
                    pairs.where(is_matched).withColumn("finding", lit(finding))
                )
            unmatched = pairs.where(~is_matched)
            unmatched_leaves = unmatched.select(coalesce(*_SIDES).alias("leaf")).select(
                "leaf.*"
            )
        unmatched_finding = expr("IF(replica IS NULL, 'missing', 'unexpected')")
        return union_all(
            [*findings, unmatched.withColumn("finding", unmatched_finding)]
        ).selectExpr(
            "file",
            "finding",
            *(
                f"coalesce(primary.{c}, replica.{c}) AS {c}"
                for c in ("record_id", "url")
            ),
            *(
                f"{s}.{c} AS {s}_{c}"
                for s in _SIDES
                for c in ("offset", "length", "intact")
            ),
        )

    return materialize_and_clean_up(primary.sparkSession, build_findings, "findings")


def find_suspect_records(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Traverse both trees top-down and return leaves under differing nodes, tagged by ``side``."""
    nodes = union_all(
        tree.withColumn("side", lit(side))
        for side, tree in zip(_SIDES, (primary, replica))
    )
    frontier = nodes.where(col("level") == ROOT_LEVEL)
    for level in reversed(range(ROOT_LEVEL)):
        differs = expr("count(*) = 1 OR min(digest) <> max(digest) AS differs")
        compared = frontier.groupBy(col("node").alias("parent")).agg(differs)
        differing, n_differing = materialize_with_count(
            compared.where("differs"), "differing"
        )
        if not n_differing:
            return nodes.limit(0)
        frontier = nodes.where(col("level") == level).join(
            differing, "parent", "left_semi"
        )
    return frontier


def _build_parent_nodes(nodes: DataFrame) -> DataFrame:
    """Aggregate file or bucket nodes into parents. Names are hashed too, to detect file renames."""
    children = sort_array(collect_list(concat_ws(" ", "node", F.hex("digest"))))
    return nodes.groupBy(expr("level + 1 AS level"), col("parent").alias("node")).agg(
        lit("root").alias("parent"),
        unhex(sha2(array_join(children, "\n"), 256)).alias("digest"),
    )


def _match_leaves(leaves: DataFrame, match_key: str) -> DataFrame:
    """Pair each file's leaves on a non-null ``match_key``, returning ``(file, primary, replica)``.

    An unmatched leaf gets its own row, with null on the other side.
    """
    null_key_salt = when(expr(match_key).isNull(), struct("side", "offset"))
    keyed = leaves.select(
        "file",
        struct(expr(match_key), null_key_salt).alias("key"),
        struct("*").alias("leaf"),
    )
    occurrence = expr(
        "row_number() OVER (PARTITION BY file, key, leaf.side ORDER BY leaf.offset)"
    )
    return (
        keyed.repartition("file", "key")
        .withColumn("turn", occurrence)
        .groupBy("file", "key", "turn")
        .agg(
            *(
                expr(f"max(IF(leaf.side = '{side}', leaf, NULL))").alias(side)
                for side in _SIDES
            )
        )
        .select("file", *_SIDES)
    )


def _hash_files(batches: Batches) -> Batches:
    nodes = (
        node
        for file_name, content in iter_files(batches)
        for node in _iter_file_nodes(file_name, content)
    )
    while chunk := list(islice(nodes, 10_000)):
        yield pa.RecordBatch.from_pylist(chunk, _NODE_SCHEMA)


def _iter_leaf_nodes(file_name: str, content: Content) -> Iterator[dict]:
    for record in records(content):
        digest = hashlib.sha256(b"\0")
        end = record.offset + record.length
        for start in range(record.offset, end, WINDOW_BYTES):
            digest.update(content[start : min(start + WINDOW_BYTES, end)])
        yield record_metadata(file_name, record) | {
            "level": 0,
            "digest": digest.digest(),
        }


def _iter_file_nodes(file_name: str, content: Content) -> Iterator[dict]:
    """Yield the nodes of a file's subtree.

    Each hash input is prefixed with its level for domain separation, so a leaf cannot be mistaken
    for a range node.
    """
    nodes = _iter_leaf_nodes(file_name, content)
    for level, bits in enumerate(RANGE_BITS, 1):
        parents = []
        for start, children in groupby(
            nodes, lambda node: node["offset"] >> bits << bits
        ):
            parent = {
                "level": level,
                "node": f"{file_name}@{start}",
                "file": file_name,
                "offset": start,
            }
            digest = hashlib.sha256(bytes([level]))
            for child in children:
                digest.update(child["offset"].to_bytes(8, "big") + child["digest"])
                yield child | {"parent": parent["node"]}
            parents.append(parent | {"digest": digest.digest()})
        nodes = parents
    bucket = hashlib.sha256(file_name.encode()).hexdigest()[:_BUCKET_DIGITS]
    yield from (node | {"parent": bucket} for node in nodes)
