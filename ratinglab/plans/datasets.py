"""Jobs that write training and test datasets. Input ratings must already be validated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.operators import splits
from ratinglab.operators.features import add_features
from ratinglab.operators.graph import MIN_PARTNERS, find_k_core, filter_ratings_by_nodes
from ratinglab.operators.movies import build_canonical_id_mapping, with_canonical_ids
from ratinglab.operators.relational import append_rows
from ratinglab.sources.scratch import scratch_scope
from ratinglab.sources.tables import write_partitions, write_table, write_tables


def prepare_model_datasets(
    ratings: DataFrame,
    movies: DataFrame,
    folder: str,
    share: float = splits.DEFAULT_SHARE,
    seed: int = splits.DEFAULT_SEED,
) -> DataFrame:
    """Write ``dev`` and ``holdout`` feature tables; return all rows with ``drawn`` and ``split``."""
    labelled = splits.split_holdout_by_sample(ratings, share, seed).drop("stratum")
    feature_tables = {
        name: add_features(
            labelled.where(F.col("split") == name).select(*ratings.columns), movies
        )
        for name in ("dev", "holdout")
    }
    write_tables(feature_tables, folder)
    return labelled


def write_three_way_split(
    ratings: DataFrame,
    folder: str,
    share: float = splits.DEFAULT_SHARE,
    seed: int = splits.DEFAULT_SEED,
) -> DataFrame:
    """Write and return the ``splits`` table, partitioned by ``split``."""
    with scratch_scope(ratings.sparkSession):
        labelled = splits.three_way_split(ratings, share, seed)
        return write_partitions(labelled, folder, "splits", "split", splits.SPLITS)


def write_stratified_sample(
    ratings: DataFrame,
    folder: str,
    share: float = splits.DEFAULT_SHARE,
    seed: int = splits.DEFAULT_SEED,
) -> dict[str, DataFrame]:
    """Write and return a stratified ``sample`` and its ``complement``."""
    with scratch_scope(ratings.sparkSession):
        marked = splits.stratified_sample(ratings, share, seed)
        tables = {
            "sample": marked.where("drawn"),
            "complement": marked.where("NOT drawn"),
        }
        return write_tables(
            {name: df.drop("drawn") for name, df in tables.items()}, folder
        )


def write_warm_test_set(train: DataFrame, test: DataFrame, folder: str) -> DataFrame:
    """Write the test rows with a known user and movie to ``test``, and all other rows to ``train``.

    Returns the input test rows with the flags used to route them.
    """
    marked = splits.mark_known_keys(test, train)
    warm_df, cold_df = (
        marked.where(cond).select(*test.columns) for cond in ("kept", "NOT kept")
    )
    write_tables({"test": warm_df, "train": append_rows(train, cold_df)}, folder)
    return marked


def consolidate_duplicate_titles(
    ratings: DataFrame, movies: DataFrame, folder: str
) -> DataFrame:
    """Write ``canonical_ids`` and the remapped ``ratings``; return the ratings with both IDs."""
    mapping = write_table(build_canonical_id_mapping(movies), folder, "canonical_ids")
    consolidated = with_canonical_ids(ratings, mapping)
    remapped = consolidated.withColumn("item_id", F.col("canonical_id")).drop(
        "canonical_id"
    )
    write_table(remapped, folder, "ratings")
    return consolidated


def write_k_core(
    ratings: DataFrame, folder: str, min_degree: int = MIN_PARTNERS
) -> DataFrame:
    """Write ``core_nodes`` and the ``core_ratings`` between them, and return the nodes."""
    with scratch_scope(ratings.sparkSession):
        nodes = write_table(find_k_core(ratings, min_degree), folder, "core_nodes")
    write_table(filter_ratings_by_nodes(ratings, nodes), folder, "core_ratings")
    return nodes
