"""Approximate Jaccard similarity join of users, using locality-sensitive hashing (LSH).

Identical movie sets are deduplicated first. Each distinct set is then hashed into buckets by its
first and last few movies under many random permutations (bottom-k sketches). Only sets with several
movies in common can collide, so a single popular movie does not generate candidates. Each candidate
pair is verified against the full sets: reported pairs are exact, and false negatives occur only by
chance.
"""

from math import ceil, floor, log, prod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratinglab.functions.columns import explode_range
from ratinglab.operators.joins import PrecountedHotKeys, HotKeys, lookup
from ratinglab.session import get_shuffle_partitions
from ratinglab.sources.scratch import release_materialized, materialize

SMALL_BUCKET = 32
MOVIES_PER_SHARD = 10_000

_SKETCH_SIZE = 4


def approx_similar_users(
    ratings: DataFrame,
    min_jaccard: float = 0.6,
    min_movies: int = 10,
    miss_rate: float = 0.01,
    small_bucket: int = SMALL_BUCKET,
    movies_per_shard: int = MOVIES_PER_SHARD,
) -> DataFrame:
    """Return similar user pairs (``user_a`` < ``user_b``) with ``n_shared`` and ``jaccard``.

    Only users with at least ``min_movies`` movies are compared. The false negative probability is
    at most ``miss_rate`` for a pair exactly at ``min_jaccard``, far lower for more similar pairs,
    and zero for identical sets.
    """
    if not 0 < min_jaccard < 1:
        raise ValueError("min_jaccard must lie strictly between 0 and 1")
    links = materialize(ratings.select("user_id", "item_id").distinct())
    members = materialize(_group_identical_sets(links, min_movies))
    representatives = members.where(F.col("user_id") == F.col("set_id"))
    set_items = lookup(
        links, representatives.drop("n_members"), "user_id", "inner"
    ).drop("user_id")

    sketch_size, n_permutations = choose_lsh_params(min_jaccard, min_movies, miss_rate)
    buckets = materialize(
        _assign_lsh_buckets(set_items, sketch_size, n_permutations, movies_per_shard)
    )
    candidates = materialize(
        _generate_candidate_pairs(buckets, set_items, min_jaccard, small_bucket)
    )
    release_materialized(buckets)

    scored_pairs = _compute_exact_jaccard(candidates, links, movies_per_shard)
    similar_pairs = scored_pairs.where(F.col("jaccard") >= min_jaccard)
    identical_pairs = representatives.where("n_members > 1").selectExpr(
        "set_id AS set_a", "set_id AS set_b", "size AS n_shared", "1D AS jaccard"
    )
    return _expand_to_user_pairs(similar_pairs.unionByName(identical_pairs), members)


def choose_lsh_params(
    min_jaccard: float, min_movies: int, miss_rate: float
) -> tuple[int, int]:
    """Return the sketch size and number of permutations needed to stay within ``miss_rate``.

    Two sets collide if the first (or last) movies of their union all lie in their intersection,
    which is least likely for the smallest sets allowed.
    """
    union_size = 2 * min_movies / (1 + min_jaccard)
    n_shared = min_jaccard * union_size
    sketch_size = max(1, min(_SKETCH_SIZE, floor((n_shared + 1) / 2)))
    collision_prob = prod((n_shared - i) / (union_size - i) for i in range(sketch_size))
    return sketch_size, ceil(log(miss_rate) / log((1 - collision_prob) ** 2))


def _group_identical_sets(links: DataFrame, min_movies: int) -> DataFrame:
    """Return each user's movie set ``size``, ``n_members`` and ``set_id`` (its lowest user ID).

    Sets are compared by a 128-bit fingerprint, which avoids collecting any set into a single row.
    """
    fingerprint = {
        f"hash_{seed}": F.bit_xor(F.xxhash64(F.lit(seed), "item_id")) for seed in (1, 2)
    }
    users = links.groupBy("user_id").agg(
        F.count("*").alias("size"),
        *(expr.alias(name) for name, expr in fingerprint.items()),
    )
    users = materialize(users.where(F.col("size") >= min_movies))
    sets = users.groupBy("size", *fingerprint).agg(
        F.min("user_id").alias("set_id"), F.count("*").alias("n_members")
    )
    return lookup(users, sets, ["size", *fingerprint]).drop(*fingerprint)


def _assign_lsh_buckets(
    set_items: DataFrame, sketch_size: int, n_permutations: int, movies_per_shard: int
) -> DataFrame:
    """Assign two buckets per set and permutation. Large sets are sketched by shard, then merged."""
    shard = F.pmod(F.xxhash64("item_id"), F.ceil(F.col("size") / movies_per_shard))
    hashes = F.sort_array(
        F.transform("items", lambda item: F.xxhash64("order_no", item))
    )
    bottom_k = F.slice("hashes", 1, sketch_size)
    top_k = F.slice(F.reverse("hashes"), 1, sketch_size)

    def hash_shards(df: DataFrame) -> DataFrame:
        shards = df.groupBy("set_id", "size", shard).agg(
            F.collect_list("item_id").alias("items")
        )
        replicated = shards.withColumn("order_no", explode_range(n_permutations))
        return replicated.select("set_id", "size", "order_no", hashes.alias("hashes"))

    is_single_shard = F.col("size") <= movies_per_shard
    merged = (
        hash_shards(set_items.where(~is_single_shard))
        .groupBy("set_id", "size", "order_no")
        .agg(
            F.sort_array(
                F.flatten(F.collect_list(F.array_union(bottom_k, top_k)))
            ).alias("hashes")
        )
    )
    bucket = F.explode(F.array(F.xxhash64(bottom_k), F.xxhash64(top_k))).alias("bucket")
    return (
        hash_shards(set_items.where(is_single_shard))
        .union(merged)
        .select("set_id", "size", bucket)
    )


def _generate_candidate_pairs(
    buckets: DataFrame, set_items: DataFrame, min_jaccard: float, small_bucket: int
) -> DataFrame:
    """Return the pairs of sets that share a bucket and whose size ratio is >= ``min_jaccard``."""
    assignments, large_buckets = _separate_small_and_large_buckets(
        buckets, small_bucket
    )
    if large_buckets is not None:
        banded, large_buckets = _separate_small_and_large_buckets(
            _split_buckets_by_set_size(large_buckets, min_jaccard), small_bucket
        )
        assignments = assignments.union(banded)
    if large_buckets is not None:
        assignments = assignments.union(
            _split_by_rare_movies(large_buckets, set_items, min_jaccard)
        )

    assignments = materialize(assignments)
    repartitioned = assignments.repartition(
        get_shuffle_partitions(assignments.sparkSession), "set_id"
    )
    left, right = (
        df.toDF(f"set_{side}", f"size_{side}", "bucket")
        for df, side in ((repartitioned, "a"), (assignments, "b"))
    )
    size_filter = (
        F.least("size_a", "size_b") / F.greatest("size_a", "size_b") >= min_jaccard
    )
    pairs = lookup(left, right, "bucket", "inner")
    return (
        pairs.where((F.col("set_a") < F.col("set_b")) & size_filter)
        .drop("bucket")
        .distinct()
    )


def _separate_small_and_large_buckets(
    buckets: DataFrame, small_bucket: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows in small buckets and those in large ones (or None), dropping singletons."""
    bucket_sizes = buckets.groupBy("bucket").agg(F.count("*").alias("n_sets"))
    shared_buckets = materialize(bucket_sizes.where(F.col("n_sets") > 1))
    is_small = F.col("n_sets") <= small_bucket
    hot_keys = PrecountedHotKeys(shared_buckets, "n_sets")

    def filter_buckets(selected: DataFrame) -> DataFrame:
        return lookup(
            buckets, selected.select("bucket"), "bucket", "left_semi", hot_keys=hot_keys
        )

    large_buckets = shared_buckets.where(~is_small)
    return filter_buckets(shared_buckets.where(is_small)), (
        None if large_buckets.isEmpty() else materialize(filter_buckets(large_buckets))
    )


def _split_buckets_by_set_size(
    large_buckets: DataFrame, min_jaccard: float
) -> DataFrame:
    """Split buckets into overlapping size bands, so that sets of comparable size share a band.

    Bands are slightly wider than the maximum size ratio of two similar sets, to allow for rounding.
    """
    band = F.floor(F.log(1.01 / min_jaccard, "size"))
    bands = F.array(F.xxhash64("bucket", band), F.xxhash64("bucket", band + 1))
    return large_buckets.withColumn("bucket", F.explode(bands))


def _split_by_rare_movies(
    large_buckets: DataFrame, set_items: DataFrame, min_jaccard: float
) -> DataFrame:
    """Split large buckets by prefix filtering, without losing any similar pairs.

    With movies ordered by ascending frequency, two similar sets share a movie within the first
    ``1 - min_jaccard`` fraction of each. Every set here has many others in its size band, so no
    single set can skew the window sort.
    """
    set_ids = large_buckets.select("set_id").distinct()
    filtered_items = materialize(lookup(set_items, set_ids, "set_id", "left_semi"))
    item_frequencies = filtered_items.groupBy("item_id").agg(
        F.count("*").alias("n_sets")
    )
    rank = F.row_number().over(
        Window.partitionBy("set_id").orderBy("n_sets", "item_id")
    )
    prefix_items = (
        lookup(filtered_items, item_frequencies, "item_id")
        .withColumn("rank", rank)
        .where((F.col("size") - F.col("rank") + 1) / F.col("size") >= min_jaccard)
    )
    sub_buckets = large_buckets.join(prefix_items.select("set_id", "item_id"), "set_id")
    return sub_buckets.select(
        "set_id", "size", F.xxhash64("bucket", "item_id").alias("bucket")
    )


def _compute_exact_jaccard(
    candidates: DataFrame, links: DataFrame, movies_per_shard: int
) -> DataFrame:
    """Compute the exact ``n_shared`` and ``jaccard`` for each candidate pair of sets.

    Sets are intersected as arrays. A large set is hashed into a power-of-two number of shards, so
    each of its shards aligns with exactly one shard of any smaller set.
    """

    def n_shards(size: Column) -> Column:
        return F.pow(2, F.ceil(F.log2(F.ceil(size / movies_per_shard)))).cast("int")

    sets = candidates.selectExpr(
        "stack(2, set_a, size_a, set_b, size_b) AS (user_id, size)"
    )
    shards = materialize(
        lookup(links, materialize(sets.distinct()), "user_id", "inner")
        .groupBy(
            "user_id", F.pmod(F.hash("item_id"), n_shards(F.col("size"))).alias("shard")
        )
        .agg(F.collect_list("item_id").alias("items"))
    )
    shard_ids = F.sequence(F.lit(0), n_shards(F.greatest("size_a", "size_b")) - 1)
    shard_pairs = candidates.withColumn("part", F.explode(shard_ids)).withColumns(
        {
            f"shard_{side}": F.col("part") % n_shards(F.col(f"size_{side}"))
            for side in "ab"
        }
    )
    hot_keys = HotKeys(shard_pairs)
    for side in "ab":
        join_keys = [f"set_{side}", f"shard_{side}"]
        shard_pairs = lookup(
            shard_pairs,
            shards.toDF(*join_keys, side),
            join_keys,
            "inner",
            hot_keys=hot_keys,
        )
    overlaps = shard_pairs.groupBy("set_a", "set_b", "size_a", "size_b").agg(
        F.sum(F.size(F.array_intersect("a", "b"))).alias("n_shared")
    )
    return overlaps.selectExpr(
        "set_a",
        "set_b",
        "n_shared",
        "n_shared / (size_a + size_b - n_shared) AS jaccard",
    )


def _expand_to_user_pairs(set_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand set pairs into user pairs, repartitioning so sets with many users don't cause skew."""
    left, right = (
        members.selectExpr(f"set_id AS set_{side}", f"user_id AS {side}")
        for side in ("a", "b")
    )
    n_partitions = get_shuffle_partitions(members.sparkSession)
    left_expanded = materialize(lookup(set_pairs, left, "set_a", "inner")).repartition(
        n_partitions, "a"
    )
    pairs = lookup(left_expanded, right, "set_b", "inner").where(
        "set_a <> set_b OR a < b"
    )
    return pairs.selectExpr(
        "least(a, b) AS user_a", "greatest(a, b) AS user_b", "n_shared", "jaccard"
    )
