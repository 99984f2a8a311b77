"""Build Merkle trees of any number and size, with a proof per leaf, by cogrouping subtrees.

A superblock is a subtree a few levels high. The bottom-up pass reduces each superblock to its root,
and those roots form the next tier. In the top-down pass, a superblock's only external input is the
path from its root to the tree root. Its nodes are cogrouped with that single row, and one UDF call
recomputes the subtree, appends the outer path to each node's inner path, and hashes along it.

Leaf proofs are never shuffled, and no task holds more than a few superblocks, regardless of tree
size. Small trees are batched together, so millions of them do not each need a UDF call.

Leaves are numbered consecutively across trees. Each row of a tier has a ``node`` digest, the index
``start`` of the node's first leaf, and the ``first`` leaf index and ``size`` of its tree.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, count, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratinglab.operators.relational import append_rows
from ratinglab.sources.scratch import materialize

DIGEST_CHARS = 64

_NODE_COLUMNS = ["first", "size", "start", "node"]
_PATH_COLUMNS = ["tree_root", "siblings", "places"]
_PROOF_SCHEMA = (
    "tree_root string, siblings array<string>, places array<int>, folded string"
)


def digest(text: str) -> str:
    """Return the SHA-256 digest of a string as lowercase hex."""
    return hashlib.sha256(text.encode()).hexdigest()


def compute_root_from_proof(
    node: str, siblings: Sequence[str], places: Sequence[int]
) -> str:
    """Compute the Merkle root from a node and its proof. This is all a verifier needs.

    For each level, ``siblings`` holds the node's sibling digests concatenated from left to right,
    and ``places`` holds the number of siblings that precede the node.
    """
    for sibling_digests, position in zip(siblings, places):
        node = digest(
            sibling_digests[: DIGEST_CHARS * position]
            + node
            + sibling_digests[DIGEST_CHARS * position :]
        )
    return node


@dataclass(frozen=True)
class TreeShape:
    """Tree layout in which each group of ``fan_out`` nodes is hashed into a parent, up to the root.

    The last group of a level may be smaller, even a single node. A single-leaf tree has that leaf
    as its root. ``levels`` is the superblock height and only affects how work is partitioned.
    """

    fan_out: int = 16
    levels: int = 2

    def __post_init__(self):
        if self.fan_out < 2 or self.levels < 1:
            raise ValueError(
                "a node needs at least two children, and a superblock one level"
            )

    def width(self, tier: int) -> int:
        """Return the number of leaves under a full superblock at the given tier."""
        return self.fan_out ** (self.levels * (tier + 1))

    def reduce(self, nodes: DataFrame, tier: int) -> DataFrame:
        """Return the root node of each superblock at the given tier."""

        def compute_roots(pack_pdf: pd.DataFrame) -> pd.DataFrame:
            pack_pdf = pack_pdf.sort_values("start")
            first_rows = pack_pdf.drop_duplicates("superblock")[_NODE_COLUMNS]
            return first_rows.assign(
                node=[root for _, root in self._superblocks(pack_pdf, tier)]
            )

        nodes = nodes.select(*_NODE_COLUMNS)
        return self._packed(nodes, tier).applyInPandas(compute_roots, nodes.schema)

    def prove(
        self, nodes: DataFrame, outer_paths: DataFrame, tier: int = 0
    ) -> DataFrame:
        """Add each node's ``tree_root`` and its proof (``siblings`` and ``places``).

        ``outer_paths`` has those three columns for each superblock root, keyed by ``start``. If the
        nodes have a ``presented`` digest to verify, ``folded`` is the root computed from it.
        """

        def build_proofs(
            pack_pdf: pd.DataFrame, outer_pdf: pd.DataFrame
        ) -> pd.DataFrame:
            pack_pdf, outer_pdf = pack_pdf.sort_values("start"), outer_pdf.sort_values(
                "start"
            )
            roots, paths = [], []
            for (level_groups, _), outer_path in zip(
                self._superblocks(pack_pdf, tier), outer_pdf.itertuples()
            ):
                paths += _extend_paths_to_leaves(
                    level_groups, list(outer_path.siblings), outer_path.places.tolist()
                )
                roots += [outer_path.tree_root] * (len(paths) - len(roots))
            presented = pack_pdf.get("presented", [None] * len(pack_pdf))
            computed_roots = [
                node and compute_root_from_proof(node, *path)
                for node, path in zip(presented, paths)
            ]
            siblings, places = (
                pd.Series(lists, pack_pdf.index, object) for lists in zip(*paths)
            )
            proofs = {
                "tree_root": roots,
                "siblings": siblings,
                "places": places,
                "folded": computed_roots,
            }
            return pack_pdf.drop(columns=["superblock", "pack"]).assign(**proofs)

        keyed_paths = outer_paths.withColumn(
            "pack", F.expr(f"start DIV {self.width(tier)}L")
        )
        schema = StructType([*nodes.schema, *StructType.fromDDL(_PROOF_SCHEMA)])
        cogrouped = self._packed(nodes, tier).cogroup(keyed_paths.groupBy("pack"))
        return cogrouped.applyInPandas(build_proofs, schema)

    def _packed(self, nodes: DataFrame, tier: int) -> GroupedData:
        """Group nodes by ``pack``: the superblocks starting in one superblock-wide leaf range."""
        width = self.width(tier)
        return (
            nodes.withColumn(
                "superblock", F.expr(f"start - (start - first) % {width}L")
            )
            .withColumn("pack", F.expr(f"superblock DIV {width}L"))
            .groupBy("pack")
        )

    def _superblocks(
        self, pack_pdf: pd.DataFrame, tier: int
    ) -> Iterator[tuple[list[list[str]], str]]:
        """Yield each superblock's concatenated sibling groups per level, and its root digest.

        The pack must be sorted by ``start``.
        """
        digests = pack_pdf["node"].tolist()
        sizes = pack_pdf["size"].tolist()
        _, start_indexes = np.unique(pack_pdf["superblock"], return_index=True)
        for start, end in pairwise([*start_indexes, len(pack_pdf)]):
            nodes, level_groups = digests[start:end], []
            for level in range(self.levels * tier, self.levels * (tier + 1)):
                if sizes[start] > self.fan_out**level:
                    level_groups.append(
                        ["".join(group) for group in batched(nodes, self.fan_out)]
                    )
                    nodes = [digest(group) for group in level_groups[-1]]
            yield level_groups, nodes[0]


@dataclass(frozen=True)
class Forest:
    """Merkle trees of one shape, stored as materialized superblock roots (``tops``) per tier."""

    shape: TreeShape
    tops: list[DataFrame]

    @classmethod
    def grow(cls, leaves: DataFrame, largest_size: int, shape: TreeShape) -> "Forest":
        """Build the forest by reducing tier by tier until the largest tree reaches its root."""
        roots_by_tier, nodes = [], leaves
        for tier in count():
            roots_by_tier.append(materialize(shape.reduce(nodes, tier)))
            if largest_size <= shape.width(tier):
                return cls(shape, roots_by_tier)
            nodes = roots_by_tier[-1].where(F.col("size") > shape.width(tier))

    @property
    def roots(self) -> DataFrame:
        """Each tree's ``first`` leaf index, its ``tree_root`` and the ``tier`` of that root."""
        tree_roots = (
            superblock_roots.where(F.col("size") <= self.shape.width(tier)).withColumn(
                "tier", F.lit(tier)
            )
            for tier, superblock_roots in enumerate(self.tops)
        )
        return append_rows(*tree_roots).select(
            "first", F.col("node").alias("tree_root"), "tier"
        )

    def outer_paths(self, roots: DataFrame | None = None) -> DataFrame:
        """Return the proof path from each leaf-tier superblock root, for ``TreeShape.prove``.

        Paths end at the tree root by default. To extend them further, pass the forest's ``roots``
        with ``siblings`` and ``places`` columns added.
        """
        if roots is None:
            path_types = {"siblings": "array<string>", "places": "array<int>"}
            roots = self.roots.withColumns(
                {name: F.array().cast(dtype) for name, dtype in path_types.items()}
            )
        root_paths = roots.select(F.col("first").alias("start"), *_PATH_COLUMNS, "tier")
        paths = root_paths.where(F.col("tier") == len(self.tops) - 1).drop("tier")
        for tier in reversed(range(len(self.tops) - 1)):
            internal_nodes = self.tops[tier].where(
                F.col("size") > self.shape.width(tier)
            )
            internal_paths = self.shape.prove(
                internal_nodes, materialize(paths), tier + 1
            )
            tier_root_paths = root_paths.where(F.col("tier") == tier).drop("tier")
            paths = append_rows(
                tier_root_paths, internal_paths.select(*tier_root_paths.columns)
            )
        return materialize(paths)


def _extend_paths_to_leaves(
    level_groups: list[list[str]], siblings: list[str], places: list[int]
) -> list[tuple]:
    """Extend a superblock root's proof path to each bottom-level node, from left to right."""
    paths = [(siblings, places)]
    for groups in reversed(level_groups):
        paths = [
            (
                [group[:offset] + group[offset + DIGEST_CHARS :], *parent_siblings],
                [offset // DIGEST_CHARS, *parent_places],
            )
            for group, (parent_siblings, parent_places) in zip(groups, paths)
            for offset in range(0, len(group), DIGEST_CHARS)
        ]
    return paths
