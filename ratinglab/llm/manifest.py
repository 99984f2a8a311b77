"""Merkle manifest of a dataset: a root digest over all rows, plus an inclusion proof for each.

Each source has a Merkle tree over its rows, and a top-level tree over those subroots gives the
root. Publishing the root commits to the dataset's contents. A row's membership can then be proved
with a few kilobytes of digests, and a later copy can be verified row by row.
"""

import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.llm.merkle import Forest, TreeShape
from ratinglab.operators.joins import PrecountedHotKeys, HotKeys, lookup
from ratinglab.operators.ordering import with_global_row_number
from ratinglab.operators.relational import append_rows
from ratinglab.sources.scratch import release_materialized, materialize
from ratinglab.sources.tables import create_small_table
from ratinglab.sources.versioned import VersionStore

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_TABLES = ("leaves", "sources", "outer_paths")


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as UTF-8 ``BYTES:VALUE`` (null: ``-``)."""
    values = (F.col(field).cast("string") for field in fields)
    length_prefixed = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return F.sha2(
        F.concat(*(F.coalesce(value, F.lit("-")) for value in length_prefixed)), 256
    )


@dataclass(frozen=True)
class Manifest:
    """Merkle trees over a dataset's ``fields``. ``root`` is ``None`` if the dataset is empty.

    ``leaves`` has each row's ``doc_id``, ``source``, ``leaf`` and ``position``. ``sources`` has
    each ``source`` with its ``first`` position, its ``size`` and its ``subroot``.
    """

    root: str | None
    fields: tuple[str, ...]
    shape: TreeShape
    leaves: DataFrame
    sources: DataFrame
    outer_paths: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        fields: Sequence[str] = FIELDS,
        shape: TreeShape = TreeShape(),
    ) -> "Manifest":
        """Build the manifest by hashing ``docs`` in a single scan. Only digests are shuffled.

        Sources are ordered by their UTF-8 bytes, and their leaves by ``doc_id`` and then by digest.
        Null sources and IDs sort first, and a null field hashes differently from an empty one.
        Texts are never truncated, and each duplicate row gets its own leaf. Other columns are
        ignored, regardless of their names.
        """
        hashed = materialize(
            docs.select("doc_id", "source", leaf_digest(fields).alias("leaf"))
        )
        leaves = with_global_row_number(hashed, ["source", "doc_id", "leaf"])
        release_materialized(hashed)
        range_aggs = F.min("position").alias("first"), F.count("*").alias("size")
        sources = materialize(leaves.groupBy("source").agg(*range_aggs))
        n_sources, max_source_size = sources.agg(
            F.count("*"), F.zeroifnull(F.max("size"))
        ).first()

        source_trees = Forest.grow(
            _leaves_to_nodes(leaves, sources), max_source_size, shape
        )
        subroots = with_global_row_number(
            source_trees.roots.toDF("tree", "node", "tier"), ["tree"], "start"
        )
        subroots = subroots.selectExpr("*", "1L AS first", f"{n_sources}L AS size")
        top_tree = Forest.grow(subroots, n_sources, shape)
        subroot_proofs = shape.prove(subroots, top_tree.outer_paths()).selectExpr(
            "tree AS first", "node AS tree_root", "tier", "siblings", "places"
        )
        outer_paths = source_trees.outer_paths(materialize(subroot_proofs))

        root = top_tree.roots.first().tree_root if n_sources else None
        sources = sources.join(
            source_trees.roots.selectExpr("first", "tree_root AS subroot"), "first"
        )
        return cls(
            root, tuple(fields), shape, leaves, materialize(sources), outer_paths
        )

    def proofs(self) -> DataFrame:
        """Return each row's ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and proof.

        ``merkle.compute_root_from_proof`` recomputes the root from the leaf using the proof's
        ``siblings`` and ``places``.
        """
        leaves = self.leaves.withColumn("presented", F.lit(None).cast("string"))
        return self._prove(leaves).drop("folded_root")

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return the ``proofs`` with a ``folded_root`` recomputed from each row in ``docs``.

        ``verified`` is true if the recomputed root equals the manifest root. Changed rows fail
        verification, and missing rows have a null ``folded_root``. Use ``differences`` to also find
        added rows.
        """
        changed_or_missing = (
            self.differences(docs).where(F.isnotnull("leaf")).drop("doc_id")
        )
        leaves_with_changes = lookup(
            self.leaves,
            materialize(changed_or_missing),
            "leaf",
            hot_keys=HotKeys(self.leaves),
        )
        actual_digest = F.when(F.isnull("change"), F.col("leaf")).otherwise(
            F.col("presented")
        )
        proofs = self._prove(
            leaves_with_changes.withColumn("presented", actual_digest).drop("change")
        )
        return proofs.withColumn(
            "verified", F.col("folded_root").eqNullSafe(F.col("root"))
        )

    def differences(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` whose manifest ``leaf`` differs from its digest in ``docs``.

        ``presented`` is the digest in ``docs``, and ``change`` is ``changed``, ``missing`` or
        ``added``. Rows are compared as sets, so duplicate counts are ignored. If an ID has several
        new rows, the smallest digest is treated as the replacement for its unmatched manifest rows,
        and the rest are reported as added.
        """
        combined = append_rows(
            self.leaves.select("doc_id", "leaf", F.lit(True).alias("listed")),
            docs.select("doc_id", leaf_digest(self.fields).alias("leaf")).withColumn(
                "listed", F.lit(False)
            ),
        )
        flags = F.bool_and("listed").alias("gone"), (~F.bool_or("listed")).alias("new")
        unmatched = materialize(
            combined.groupBy("doc_id", "leaf").agg(*flags).where("gone OR new")
        )
        min_new_digest = F.min(F.when(F.col("new"), F.col("leaf")))
        replacements = materialize(
            unmatched.groupBy("doc_id").agg(
                F.when(F.bool_or("gone"), min_new_digest).alias("stand_in")
            )
        )
        return (
            lookup(unmatched, replacements, "doc_id", null_safe=True)
            .where("NOT leaf <=> stand_in")
            .selectExpr(
                "doc_id",
                "if(gone, leaf, NULL) AS leaf",
                "if(gone, stand_in, leaf) AS presented",
                "if(gone, if(stand_in IS NULL, 'missing', 'changed'), 'added') AS change",
            )
        )

    def save(self, path: str) -> None:
        """Save the manifest as a new version under ``path``."""
        spark = self.leaves.sparkSession
        summary = json.dumps([self.root, self.fields, astuple(self.shape)])
        tables = {name: getattr(self, name) for name in _TABLES}
        tables["summary"] = create_small_table(spark, [(summary,)], "json string")
        VersionStore(spark, path).commit(tables)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> "Manifest":
        """Load a saved manifest, defaulting to the latest committed version."""
        version_dir = VersionStore(spark, path).find(version)
        root, fields, shape = json.loads(
            spark.read.parquet(f"{version_dir}/summary").first().json
        )
        tables = (spark.read.parquet(f"{version_dir}/{name}") for name in _TABLES)
        return cls(root, tuple(fields), TreeShape(*shape), *tables)

    def _prove(self, leaves: DataFrame) -> DataFrame:
        # Cast IDs to string: pandas converts long columns with nulls to float, losing precision.
        nodes = _leaves_to_nodes(leaves, self.sources).withColumn(
            "doc_id", F.col("doc_id").cast("string")
        )
        return self.shape.prove(nodes, self.outer_paths).select(
            F.col("doc_id").cast(leaves.schema["doc_id"].dataType),
            "source",
            F.col("node").alias("leaf"),
            F.col("tree_root").alias("subroot"),
            F.lit(self.root).cast("string").alias("root"),
            "siblings",
            "places",
            F.col("folded").alias("folded_root"),
        )


def _leaves_to_nodes(leaves: DataFrame, sources: DataFrame) -> DataFrame:
    source_ranges = sources.select("source", "first", "size")
    hot_keys = PrecountedHotKeys(sources, "size")
    joined = lookup(leaves, source_ranges, "source", null_safe=True, hot_keys=hot_keys)
    return joined.withColumnsRenamed({"leaf": "node", "position": "start"})
