"""Readers for corpus tables, and sampling of labelled examples for classifier training."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.llm.expressions import text_or_empty
from ratinglab.sources.scratch import materialize


@dataclass(frozen=True)
class Corpus:
    """A directory that stores each table as ``NAME.parquet``, either a file or a directory."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """The documents table: ``doc_id``, ``text`` and any additional columns."""
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """Labels for a subset of documents: ``doc_id``, and ``quality`` and ``toxic`` as 0 or 1."""
        return self._read("labels")

    @property
    def benchmark(self) -> DataFrame:
        """Benchmark items to exclude from training data: ``item_id`` and ``text``."""
        return self._read("benchmark")

    @property
    def pages(self) -> DataFrame:
        """Raw web pages: ``page_id``, ``url`` and ``html``."""
        return self._read("pages")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string maps to ``fold``. Null ids never match."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def labelled_examples(
    docs: DataFrame, labels: DataFrame, column: str, limit: int
) -> DataFrame:
    """Materialise the distinct (``text``, ``label``) pairs of at most ``limit`` labelled documents.

    Documents are sampled by a hash of their id, so the sample is uniform and deterministic, and
    ``limit`` caps the size of the broadcast used to look up their texts. Rows with a null label or
    id are ignored. Examples are deduplicated so that a heavily repeated text cannot dominate a model.
    """
    valid_labels = (
        labels.select("doc_id", F.col(column).cast("int").alias("label"))
        .dropna()
        .distinct()
    )
    # Prefilter to about twice the limit, so the sort input stays small regardless of label count.
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = valid_labels.where(
        sample_key * F.lit(valid_labels.count()) <= 2 * limit + 100
    )
    sampled_labels = candidates.orderBy(sample_key, "doc_id", "label").limit(limit)
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return materialize(
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "label")
        .distinct()
    )
