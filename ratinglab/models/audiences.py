"""How much users like each genre, and grouping them into audiences by the genres they rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratinglab.functions.numeric import DEFAULT_LAMBDA
from ratinglab.functions.titles import GENRE_SEPARATOR
from ratinglab.models.bias import fit_bias_model
from ratinglab.models.effects import ID_EFFECTS
from ratinglab.operators.features import add_features
from ratinglab.operators.joins import lookup
from ratinglab.operators.ordering import with_global_row_number
from ratinglab.sources.scratch import materialize
from ratinglab.sources.tables import create_small_table

N_AUDIENCES = 8


def genre_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``n_rows`` per user and ``primary_genre``, null being a genre."""
    rows = add_features(ratings, movies, ["primary_genre"])
    return rows.groupBy("user_id", "primary_genre").agg(F.count("*").alias("n_rows"))


def genre_affinity(
    ratings: DataFrame, movies: DataFrame, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Per user and single ``genre``: ``n_ratings``, ``mean_rating`` and a shrunk ``affinity``.

    The affinity is what the movie and user effects leave unexplained. A rating counts in full under
    every genre that its movie names, and names are compared exactly.
    """
    model = fit_bias_model(ratings, movies, lam, ID_EFFECTS)
    names = F.array_except(
        F.split("genres", f"[{GENRE_SEPARATOR}]"), F.array(F.lit(""))
    )
    by_genre = model.attach(ratings, ["genres"]).withColumn("genre", F.explode(names))
    return by_genre.groupBy("user_id", "genre").agg(
        F.count("*").alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        (F.sum(F.col("rating") - model.prediction()) / (F.count("*") + lam)).alias(
            "affinity"
        ),
    )


def taste_clusters(counts: DataFrame, k: int = N_AUDIENCES, seed: int = 1) -> DataFrame:
    """Each user's ``n_ratings`` and ``cluster_id``, by k-means on their shares per genre.

    Every genre has a dimension of its own, and a profile is a sparse vector of the user's genres.
    """
    genres = with_global_row_number(
        counts.select("primary_genre").distinct(), ["primary_genre"]
    )
    n_genres = genres.count()
    if not n_genres:
        schema = "user_id bigint, n_ratings bigint, cluster_id int"
        return create_small_table(counts.sparkSession, [], schema)

    entries = F.sort_array(
        F.collect_list(F.struct(F.expr("position - 1 AS index"), "n_rows"))
    )
    users = (
        lookup(counts, genres, "primary_genre", null_safe=True)
        .groupBy("user_id")
        .agg(F.sum("n_rows").alias("n_ratings"), entries.alias("entries"))
    )
    shares = F.transform("entries.n_rows", lambda n_rows: n_rows / F.col("n_ratings"))
    features = _sparse_vector(n_genres, F.col("entries.index"), shares)
    profiles = materialize(
        users.select("user_id", "n_ratings", features.alias("features"))
    )
    clustering = KMeans(k=k, seed=seed, predictionCol="cluster_id").fit(profiles)
    return clustering.transform(profiles).select("user_id", "n_ratings", "cluster_id")


def cluster_centres(counts: DataFrame, clusters: DataFrame) -> DataFrame:
    """Per audience and genre that it rates: ``n_users`` and their mean ``share`` of the genre."""
    sizes = clusters.groupBy("cluster_id").agg(F.count("*").alias("n_users"))
    share_sums = (
        lookup(counts, clusters, "user_id")
        .groupBy("cluster_id", "primary_genre")
        .agg(F.sum(F.col("n_rows") / F.col("n_ratings")).alias("share_sum"))
    )
    return share_sums.join(sizes, "cluster_id").selectExpr(
        "cluster_id", "n_users", "primary_genre", "share_sum / n_users AS share"
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """An ML vector made in the JVM. No function builds one, but JSON can be read as any type."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    stored_form = F.struct(
        *(value.alias(name) for name, value in fields.items())
    ).alias("vector")
    schema = StructType().add("vector", VectorUDT())
    return F.from_json(F.to_json(F.struct(stored_form)), schema)["vector"]
