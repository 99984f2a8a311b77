"""Group near-duplicate documents as connected components of a verified similarity graph.

Documents with identical shingle sets are collapsed into one node. Nodes are bucketed by MinHash LSH
bands, and those that share no bucket are pruned. Only the remaining candidates are joined back to
their texts and verified (``bayes_lsh``) in blocks of bounded size (``block_linking``).
"""

from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.batches import map_texts
from ratinglab.llm.bayes_lsh import Verifier, compute_signatures
from ratinglab.llm.block_linking import BlockLinker, shingle_sets
from ratinglab.llm.expressions import row_key, unique_column_name, with_struct_fields
from ratinglab.operators.joins import PrecountedHotKeys, lookup, find_duplicate_key_rows
from ratinglab.sources.scratch import (
    release_materialized,
    materialize,
    materialize_scoped,
)

SHINGLE_WORDS = 5
THRESHOLD = 0.8
MISS_PROBABILITY = 1e-5
BLOCK_DOCUMENTS = 1024

_SKETCH_TYPE = "struct<n_shingles: bigint, set_key: binary, signature: binary>"


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    miss_probability: float = MISS_PROBABILITY,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    A document's shingles are its distinct sequences of ``shingle_words`` words, split on ASCII
    whitespace with A-Z lowercased; a shorter document yields a single shingle. Documents are linked
    if the Jaccard similarity of their shingle sets is at least ``threshold``. There are no false
    positives, and a true link is missed with probability at most ``miss_probability``.
    ``block_documents`` only controls task size.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and a row is kept if
    that equals its own id. Texts that are null or have no words are never linked. Rows with null or
    duplicate ids are processed like any other, and ``component_id`` is null only if every id in the
    component is null. Texts are never truncated, other columns are ignored, and empty input
    produces no groups.
    """
    verifier = Verifier.tuned(threshold, miss_probability)
    grouped = _assign_duplicate_groups(
        docs, BlockLinker(verifier, shingle_words, block_documents)
    )
    component_id = F.col("keeper.doc_id").alias("component_id")
    is_kept = F.col("doc_id").eqNullSafe(component_id).alias("kept")
    return grouped.select("doc_id", "n_shingles", component_id, is_kept)


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    miss_probability: float = MISS_PROBABILITY,
) -> DataFrame:
    """Deduplicate to exactly one row per group in ``near_duplicate_groups``, preserving columns.

    The row with the smallest ``doc_id`` is kept, with ties broken by a hash of the text. Rows with
    no words are always kept, even if they are exact duplicates.
    """
    verifier = Verifier.tuned(threshold, miss_probability)
    key_col = unique_column_name(docs, "key")
    is_duplicate_col = unique_column_name(docs, "repeated")
    representatives = materialize(
        _assign_duplicate_groups(
            docs, BlockLinker(verifier, shingle_words, BLOCK_DOCUMENTS)
        )
        .where(F.col("row_key") == F.col("keeper.row_key"))
        .groupBy(F.col("row_key").alias(key_col))
        .agg((F.count_if(F.col("n_shingles") > 0) > 1).alias(is_duplicate_col))
    )
    retained = docs.withColumn(key_col, row_key()).join(
        representatives.hint("shuffle_hash"), key_col
    )
    passthrough = retained.where(~F.col(is_duplicate_col))
    deduplicated = retained.where(is_duplicate_col).dropDuplicates([key_col])
    return passthrough.union(deduplicated).drop(key_col, is_duplicate_col)


def _assign_duplicate_groups(docs: DataFrame, linker: BlockLinker) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key``, ``n_shingles`` and representative (``keeper``)."""
    sketch = map_texts(
        docs, partial(_compute_sketches, width=linker.shingle_words), _SKETCH_TYPE
    )
    keyed = docs.select("doc_id", "text", row_key().alias("row_key"))
    sketches = materialize(with_struct_fields(keyed, sketch).drop("text"))

    row_ref = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    nodes = materialize(
        sketches.where(F.col("n_shingles") > 0)
        .groupBy("set_key", "signature")
        .agg(F.min(row_ref).alias("first"), F.count("*").alias("n_rows"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    labeled_nodes = materialize_scoped(
        docs.sparkSession, partial(_label_components, docs, nodes, linker)
    )
    representatives = materialize(
        labeled_nodes.groupBy("label").agg(
            F.min("first").alias("keeper"), F.count("*").alias("n")
        )
    )
    labeled_nodes = lookup(
        labeled_nodes,
        representatives,
        "label",
        hot_keys=PrecountedHotKeys(representatives, "n"),
    )
    set_representatives = materialize(
        nodes.join(labeled_nodes.select("node", "keeper"), "node", "left")
        .where(F.isnotnull("keeper") | (F.col("n_rows") > 1))
        .select("set_key", F.coalesce("keeper", "first").alias("keeper"), "n_rows")
    )
    release_materialized(nodes)
    grouped = lookup(
        sketches,
        set_representatives,
        "set_key",
        hot_keys=PrecountedHotKeys(set_representatives, "n_rows"),
    )
    return grouped.withColumn("keeper", F.coalesce("keeper", row_ref))


def _label_components(
    docs: DataFrame, nodes: DataFrame, linker: BlockLinker
) -> DataFrame:
    """Return each ``node`` that shares a bucket, with its ``first`` row and component ``label``."""
    bucket_entries = nodes.select(
        "node", F.explode(linker.verifier.buckets("signature")).alias("bucket")
    )
    members = materialize(find_duplicate_key_rows(bucket_entries, "bucket"))
    bucket_stats = materialize(
        members.groupBy("bucket").agg(
            F.count("*").alias("n"), F.min("node").alias("leader")
        )
    )
    hot_buckets = PrecountedHotKeys(bucket_stats, "n")

    # Near-duplicates usually share the same minimum bucket leader (``home``), and the most
    # representative nodes fall in the largest buckets (``typical``).
    node_stats = (
        lookup(members, bucket_stats, "bucket", hot_keys=hot_buckets)
        .groupBy("node")
        .agg(F.min("leader").alias("home"), F.sum("n").alias("typical"))
    )
    candidate_nodes = nodes.select("node", "signature", "first.row_key").join(
        node_stats, "node"
    )
    texts = docs.select(row_key().alias("row_key"), "text")
    candidates = (
        texts.join(candidate_nodes.hint("shuffle_hash"), "row_key")
        .drop("row_key")
        .distinct()
    )
    labels = linker.labels(materialize(candidates), members, hot_buckets)
    return labels.join(nodes.select("node", "first"), "node")


def _compute_sketches(texts: pa.Array, width: int) -> pa.Array:
    sets = shingle_sets(texts, width)
    set_keys = pa.array(
        [xxhash.xxh3_128_digest(shingles) for shingles in sets.runs()], pa.binary()
    )
    signatures = pa.array(
        [row.tobytes() for row in compute_signatures(sets)], pa.binary()
    )
    return pa.StructArray.from_arrays(
        [pa.array(sets.sizes), set_keys, signatures],
        ["n_shingles", "set_key", "signature"],
    )
