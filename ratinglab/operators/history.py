"""Point-in-time features for each rating, for training tables without data leakage.

Running totals are window aggregates over the ratings, with one shuffle per grouping. Global totals,
and those of a user or movie too large for one task, are computed in two stages: within time ranges
(spans), then across them. A span covers at most one period, and less where ratings are dense.
"""

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratinglab.functions.times import period_number
from ratinglab.operators.joins import HotKeys, lookup
from ratinglab.session import get_task_count
from ratinglab.sources.scratch import materialize

PERIOD_S = 2**20

_SPANS_PER_TASK = 4


def point_in_time_features(ratings: DataFrame, period_s: int = PERIOD_S) -> DataFrame:
    """Add user, movie and global statistics over strictly earlier rows to each valid rating.

    The columns are ``user_n``, ``user_mean``, ``item_n``, ``item_mean``, ``overall_mean`` and
    ``user_gap_s``, the time since the user's last rating. Rows with the same timestamp are excluded
    from each other's history. With no history, counts are 0 and means and gaps are null.
    """
    partitioner = _TimeRangePartitioner(ratings, period_s)
    hot_keys = HotKeys(ratings)
    features = partitioner.with_past(ratings, [], ratings, "overall")
    for entity in ("user", "item"):
        keys = [f"{entity}_id"]
        hot_df = hot_keys.salting(keys).hot
        hot_ratings = (
            ratings.limit(0)
            if hot_df is None
            else ratings.join(F.broadcast(hot_df), keys, "semi")
        )
        features = partitioner.with_past(features, keys, hot_ratings, entity)
    return features.select(
        *ratings.columns,
        "user_n",
        "user_mean",
        "item_n",
        "item_mean",
        "overall_mean",
        "user_gap_s",
    )


class _TimeRangePartitioner:
    """Splits ratings into time spans at timestamp quantiles and period boundaries.

    Each quantile split point gets its own one-second span. That span may hold any number of rows,
    but they are excluded from each other's history, so they need not be in the same partition.
    """

    def __init__(self, ratings: DataFrame, period_s: int):
        self._period_s = period_s
        self._n_tasks = get_task_count(ratings.sparkSession, ratings.count())
        n_spans = _SPANS_PER_TASK * self._n_tasks
        probabilities = [i / n_spans for i in range(n_spans)]
        quantiles = ratings.approxQuantile("epoch_s", probabilities, 0.25 / n_spans)
        self._cuts = sorted(set(map(int, quantiles))) or [0]
        self._hot_keys = HotKeys(ratings, lambda sample, _: self._with_span(sample))

    def with_past(
        self, df: DataFrame, keys: list[str], hot_ratings: DataFrame, prefix: str
    ) -> DataFrame:
        """Add ``{prefix}_n``, ``{prefix}_mean`` and ``{prefix}_gap_s`` from each key's earlier rows.

        ``hot_ratings`` must contain all ratings of the keys to be aggregated per span.
        """
        prior_totals = self._before_spans(hot_ratings, keys)
        join_keys = [*keys, "_span"]
        df = lookup(
            self._with_span(df), prior_totals, join_keys, hot_keys=self._hot_keys
        )
        is_hot = F.isnotnull("_old_n")
        is_split_point = F.expr(f"epoch_s IN ({', '.join(map(str, self._cuts))})")
        subpartition_cols = {
            "_span": F.when(is_hot, F.col("_span")),
            "_part": F.when(is_hot & is_split_point, F.spark_partition_id()),
        }
        partition_keys = [*keys, *subpartition_cols]
        window = Window.partitionBy(*partition_keys).orderBy("epoch_s")
        preceding = window.rangeBetween(Window.unboundedPreceding, -1)
        n = F.count("*").over(preceding) + F.zeroifnull("_old_n")
        total = F.zeroifnull(F.sum("rating").over(preceding)) + F.zeroifnull(
            "_old_total"
        )
        gap = F.col("epoch_s") - F.coalesce(
            F.max("epoch_s").over(preceding), "_old_last_s"
        )
        feature_cols = {
            f"{prefix}_n": n,
            f"{prefix}_mean": F.try_divide(total, n),
            f"{prefix}_gap_s": gap,
        }
        partitioned = df.withColumns(subpartition_cols).repartition(
            self._n_tasks, *partition_keys
        )
        return partitioned.withColumns(feature_cols).drop(
            *subpartition_cols, "_old_n", "_old_total", "_old_last_s"
        )

    def _before_spans(self, ratings: DataFrame, keys: list[str]) -> DataFrame:
        """Return the count, sum and latest time of earlier ratings per key and non-empty span."""
        grouped = self._with_span(ratings).groupBy(*keys, "_span")
        totals = grouped.agg(
            F.count("*").alias("n"),
            F.sum("rating").alias("total"),
            F.max("epoch_s").alias("last"),
        )
        window = Window.partitionBy(*keys).orderBy("_span")
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return materialize(
            totals.select(
                *keys,
                "_span",
                F.zeroifnull(F.sum("n").over(preceding)).alias("_old_n"),
                F.sum("total").over(preceding).alias("_old_total"),
                F.max("last").over(preceding).alias("_old_last_s"),
            )
        )

    def _with_span(self, df: DataFrame) -> DataFrame:
        """Add ``_span``, which increases at each split point, a second later and every period."""
        boundaries = sorted(
            {float(point + offset) for point in self._cuts for offset in (0, 1)}
        )
        splits = [float("-inf"), *boundaries, float("inf")]
        bucketed = Bucketizer(
            splits=splits, inputCol="epoch_s", outputCol="_span"
        ).transform(df)
        span = F.col("_span").cast("bigint") + period_number("epoch_s", self._period_s)
        return bucketed.withColumn("_span", span)
