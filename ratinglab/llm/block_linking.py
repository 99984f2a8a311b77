"""Cluster nodes that share LSH buckets without materializing all candidate pairs.

A skewed bucket may hold a third of the corpus, so members are compared in blocks of bounded size:

1. Nodes are partitioned into blocks, co-locating likely duplicates, and each block is verified
   independently. A partition that spans many blocks replicates its most representative node to all
   of them, which links that node's near-duplicates in linear time.
2. A bucket is open (unresolved) if it spans several blocks and still contains several clusters.
   Members with too many shingles unique to their own cluster cannot link further and are pruned.
   This eliminates, also in linear time, large buckets caused only by shared boilerplate.
3. Each remaining outlier (``stray``), a member outside its bucket's main cluster, is prefiltered
   against the other members. This step shuffles parity sketches instead of texts, in block groups
   (``ward``). Shared shingles cancel out of the sketches, so they distinguish even documents
   generated from the same template.
4. Nodes that pass the prefilter are verified on their full texts, one pair of blocks at a time.

Every pair that shares a bucket is therefore verified, proven dissimilar, or already connected.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.batches import list_array, map_texts, chunk_texts
from ratinglab.llm.bayes_lsh import Verifier
from ratinglab.llm.expressions import with_struct_fields
from ratinglab.llm.hashing import Ragged, extend_hashes, shingle_hashes, word_hashes
from ratinglab.llm.parity import fold_sketches, may_be_similar, parity_sketch
from ratinglab.operators.graph import label_components
from ratinglab.operators.joins import PrecountedHotKeys, HotKeys, lookup
from ratinglab.operators.relational import append_rows
from ratinglab.sources.scratch import materialize

# Texts longer than this occupy multiple slots in a block.
_BYTES_PER_SLOT = 4096
_BLOCKS_PER_GROUP = 16
_FULL_GROUP_FRACTION = 1 / 256
_ALL_GROUPS = -1
_CONTENT_COLUMNS = ["signature", "text"]
_SKETCH_TYPE = "struct<size: bigint, sketch: binary>"


@dataclass(frozen=True)
class BlockLinker:
    """Runs a verifier over candidates in blocks of about ``block_size`` documents."""

    verifier: Verifier
    shingle_words: int
    block_size: int

    def labels(
        self, candidates_df: DataFrame, members_df: DataFrame, hot_buckets: HotKeys
    ) -> DataFrame:
        """Return each ``node`` with a ``label`` that identifies its connected component.

        ``candidates_df`` holds each node's ``signature``, ``text``, a partition key shared by
        likely duplicates (``home``), and a score of how representative of them it is
        (``typical``). ``members_df`` maps nodes to each shared ``bucket``, and ``hot_buckets``
        identifies the skewed buckets. Both DataFrames must be materialized.
        """
        assigned_df = materialize(self._link_within_blocks(candidates_df))
        open_members_df = materialize(
            _open_bucket_members(members_df.join(assigned_df, "node"), hot_buckets)
        )
        tiles_df = self._visits(open_members_df, candidates_df)
        merged_df = self._merge(tiles_df.join(candidates_df.drop("home"), "node"))
        edges_df = (
            merged_df.where("label != merged")
            .selectExpr("label AS a", "merged AS b")
            .distinct()
        )
        components_df = label_components(edges_df, b_is_hub=True).toDF(
            "label", "component"
        )
        labelled_df = lookup(assigned_df, components_df, "label")
        return labelled_df.select(
            "node", F.coalesce("component", "label").alias("label")
        )

    def _link_within_blocks(self, candidates_df: DataFrame) -> DataFrame:
        """Return each ``node`` with its ``block`` and its cluster ``label`` within that block.

        The hub, the most representative node of a ``home`` partition, is replicated to all of the
        partition's blocks and keeps its own label in each, so labels are consistent across blocks.
        """
        hub = F.max_by("node", F.struct("typical", "node")).alias("node")
        assigned_df, partitions_df = self._deal(
            candidates_df.withColumn("places", _slot_count()), ["home"], hub
        )
        block_numbers = F.explode(
            F.sequence(F.lit(0).cast("bigint"), F.col("n_blocks") - 1)
        )
        replicas_df = (
            partitions_df.where("n_blocks > 1")
            .join(candidates_df, ["node", "home"])
            .withColumn("number", block_numbers)
            .withColumn("block", F.xxhash64("home", "number"))
        )
        columns = (
            "node",
            "node AS label",
            "block AS tile",
            "typical",
            "home",
            *_CONTENT_COLUMNS,
        )
        tiles_df = append_rows(
            assigned_df.selectExpr(*columns, "true AS stays"),
            replicas_df.selectExpr(*columns, "false AS stays"),
        )
        merged_df = self._merge(tiles_df).where("stays")
        return merged_df.selectExpr(
            "node", "typical", "home", "tile AS block", "merged AS label"
        )

    def _visits(
        self, open_members_df: DataFrame, candidates_df: DataFrame
    ) -> DataFrame:
        """Return the nodes that pass the prefilter, with their ``label``, once per ``tile``."""
        threshold = self.verifier.threshold

        def prefilter(table: pa.Table) -> pa.Table:
            return _prefilter_candidates(table, threshold)

        group_pairs = self._meetings(open_members_df, candidates_df).groupBy("meeting")
        return group_pairs.applyInArrow(prefilter, "node long, label long, tile long")

    def _meetings(
        self, open_members_df: DataFrame, candidates_df: DataFrame
    ) -> DataFrame:
        """Return the sketched nodes of open buckets, once per block group pair (``meeting``).

        Outliers get separate block groups, so a few of them cost a large cluster only one extra
        pass.
        """
        aggs = F.max("stray").alias("strays"), F.min("crowd").alias("crowd")
        nodes_df = (
            open_members_df.groupBy("node", "label")
            .agg(*aggs)
            .join(candidates_df, "node")
        )
        linkable_df = nodes_df.join(self._hopeless(nodes_df), "node", "left_anti")
        sketch = map_texts(
            nodes_df, partial(_compute_sketches, self.shingle_words), _SKETCH_TYPE
        )
        sketches_df = with_struct_fields(
            linkable_df.withColumn("places", _slot_count()), sketch
        ).drop(*_CONTENT_COLUMNS)
        assigned_df, _ = self._deal(materialize(sketches_df), ["crowd", "strays"])
        group_key = F.xxhash64(
            "crowd", "strays", F.expr(f"number DIV {_BLOCKS_PER_GROUP}")
        )
        assigned_df = assigned_df.select(
            "node", "label", "block", group_key.alias("ward"), "size", "sketch"
        )

        # If a bucket covers enough of a block group, request the whole group with a wildcard key.
        # This avoids requesting nodes that share many buckets once for every one of those buckets.
        is_sparse = (
            F.count("*") < self.block_size * _BLOCKS_PER_GROUP * _FULL_GROUP_FRACTION
        )
        join_keys = F.when(is_sparse, F.collect_list("node")).otherwise(
            F.array(F.lit(_ALL_GROUPS))
        )
        bucket_groups_df = materialize(
            open_members_df.join(assigned_df.select("node", "ward"), "node")
            .groupBy("bucket", "ward", "stray")
            .agg(join_keys.alias("parties"))
        )
        pair_key = F.xxhash64(
            F.least("ward", "other"), F.greatest("ward", "other")
        ).alias("meeting")
        pairs_df = lookup(
            bucket_groups_df,
            materialize(_target_groups(bucket_groups_df)),
            ["bucket", "stray"],
            "inner",
        )
        requests_df = pairs_df.select(
            "ward", pair_key, F.explode("parties").alias("party")
        ).distinct()
        keyed_df = assigned_df.withColumn(
            "party", F.explode(F.array("node", F.lit(_ALL_GROUPS)))
        )
        return requests_df.join(keyed_df, ["ward", "party"]).drop("party").distinct()

    def _hopeless(self, nodes_df: DataFrame) -> DataFrame:
        """Return nodes that share too few shingles with other clusters to link to any of them.

        A shingle unique to one cluster is counted only for the smallest and largest node id that
        has it. This avoids a join and can only underestimate a node's count of such shingles.
        """
        shingles = map_texts(
            nodes_df, partial(_shingle_lists, self.shingle_words), "array<bigint>"
        )
        shingles_df = nodes_df.withColumn("set", shingles).selectExpr(
            "node", "label", "size(set) AS size", "explode(set) AS shingle"
        )
        min_node = F.struct(
            F.min("node").alias("node"), F.min_by("size", "node").alias("size")
        )
        max_node = F.struct(
            F.max("node").alias("node"), F.max_by("size", "node").alias("size")
        )
        exclusive_df = (
            shingles_df.groupBy("shingle")
            .agg(
                F.array_distinct(F.array(min_node, max_node)).alias("owners"),
                (F.min("label") == F.max("label")).alias("private"),
            )
            .where("private")
        )
        counts_df = (
            exclusive_df.select(F.inline("owners")).groupBy("node", "size").count()
        )
        numerator, denominator = self.verifier.threshold.as_integer_ratio()
        return counts_df.where(
            f"(size - count) * {denominator}L < size * {numerator}L"
        ).select("node")

    def _deal(
        self, nodes_df: DataFrame, keys: Sequence[str], *aggs: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Hash-partition the nodes of each key into blocks.

        Return the nodes with their ``block``, and one row per key with ``n_blocks`` and ``aggs``.
        """
        n_blocks = F.ceil(F.sum("places") / self.block_size).alias("n_blocks")
        stats_df = materialize(
            nodes_df.groupBy(*keys).agg(n_blocks, F.count("*").alias("n"), *aggs)
        )
        multi_block_df = stats_df.where("n_blocks > 1").select(*keys, "n_blocks")
        joined_df = lookup(
            nodes_df, multi_block_df, keys, hot_keys=PrecountedHotKeys(stats_df, "n")
        )
        salt = F.pmod(F.xxhash64("node"), F.coalesce("n_blocks", F.lit(1)))
        return (
            joined_df.withColumns({"number": salt, "block": F.xxhash64(*keys, salt)}),
            stats_df,
        )

    def _merge(self, tiles_df: DataFrame) -> DataFrame:
        """Cluster each ``tile`` and replace the content columns with the ``merged`` label.

        A tile's most representative node is processed first, as it likely matches most others.
        """
        verifier = self.verifier
        width = self.shingle_words

        def merge_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by([("typical", "descending"), ("node", "descending")])
            chunk_sets = [
                shingle_sets(chunk, width)
                for chunk in chunk_texts(tile["text"].combine_chunks())
            ]
            signatures = np.frombuffer(
                b"".join(tile["signature"].to_pylist()), np.uint8
            )
            merged_labels = verifier.merge(
                signatures.reshape(len(tile), -1),
                Ragged.joined(chunk_sets),
                tile["label"].to_numpy(),
            )
            return tile.drop_columns(_CONTENT_COLUMNS).append_column(
                "merged", pa.array(merged_labels)
            )

        schema = tiles_df.drop(*_CONTENT_COLUMNS).schema.add("merged", "long")
        return tiles_df.groupBy("tile").applyInArrow(merge_tile, schema)


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted hashes of each text's distinct shingles."""
    return shingle_hashes(word_hashes(texts), width).distinct()


def _open_bucket_members(members_df: DataFrame, hot_buckets: HotKeys) -> DataFrame:
    """Return the members of buckets that span multiple blocks and clusters.

    ``stray`` flags members outside the bucket's main cluster, and ``crowd`` is the bucket's
    minimum ``home`` key.
    """
    is_open = (F.min("block") < F.max("block")) & (F.min("label") < F.max("label"))
    aggs = F.max_by("label", "typical").alias("main"), F.min("home").alias("crowd")
    open_buckets_df = (
        members_df.groupBy("bucket").agg(*aggs, is_open.alias("open")).where("open")
    )
    open_members_df = lookup(
        members_df,
        materialize(open_buckets_df),
        "bucket",
        "inner",
        hot_keys=hot_buckets,
    )
    return open_members_df.selectExpr(
        "bucket", "node", "label", "label != main AS stray", "crowd"
    )


def _target_groups(bucket_groups_df: DataFrame) -> DataFrame:
    """Return the block groups (``other``) to compare against, keyed by ``bucket`` and ``stray``.

    Outliers are compared against every block group in their bucket, and other members only
    against the groups that contain one of its outliers.
    """
    outlier_flags = F.array_distinct(F.array(F.lit(True), ~F.max("stray"))).alias(
        "seekers"
    )
    targets_df = bucket_groups_df.groupBy("bucket", F.col("ward").alias("other")).agg(
        outlier_flags
    )
    return targets_df.select("bucket", F.explode("seekers").alias("stray"), "other")


def _prefilter_candidates(table: pa.Table, threshold: Fraction) -> pa.Table:
    """For each pair of blocks (``tile``), return the nodes that may match a different cluster."""
    nodes, labels, blocks, groups, sizes = (
        table[name].to_numpy() for name in ("node", "label", "block", "ward", "size")
    )
    sketches = fold_sketches(table["sketch"].to_pylist())
    order = np.argsort(blocks)
    rows_by_block = np.split(
        order, np.flatnonzero(blocks[order][1:] != blocks[order][:-1]) + 1
    )
    is_single_group = groups.min() == groups.max()
    selected = []
    tiles = []
    for left, right in combinations_with_replacement(rows_by_block, 2):
        if is_single_group or groups[left[0]] != groups[right[0]]:
            is_candidate = labels[left, None] != labels[right]
            if is_candidate.any():
                is_candidate &= may_be_similar(sketches, sizes, left, right, threshold)
            selected.append(
                np.union1d(
                    left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)]
                )
            )
            tile = extend_hashes(
                *(blocks[side[:1]].view(np.uint64) for side in (left, right))
            )
            tiles.append(tile.view(np.int64).repeat(len(selected[-1])))
    rows = np.concatenate(selected)
    return pa.table(
        {"node": nodes[rows], "label": labels[rows], "tile": np.concatenate(tiles)}
    )


def _compute_sketches(width: int, texts: pa.Array) -> pa.Array:
    sets = shingle_sets(texts, width)
    sketches = pa.array(map(parity_sketch, sets.runs()), pa.binary())
    return pa.StructArray.from_arrays([sets.sizes, sketches], ["size", "sketch"])


def _slot_count() -> Column:
    return F.ceil(F.octet_length("text") / _BYTES_PER_SLOT)


def _shingle_lists(width: int, texts: pa.Array) -> pa.Array:
    sets = shingle_sets(texts, width)
    return list_array(sets.values.view(np.int64), sets.sizes)
