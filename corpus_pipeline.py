"""Turn raw documents into training tokens: filter, deduplicate, decontaminate, redact, tokenize.

Every stage takes a session, the previous stage's output, and the directory of the corpus tables.
All but the last preserve the input columns. Results are materialized as Parquet in the shared
checkpoint directory, so losing an executor never recomputes an earlier stage.

    spark-submit --py-files ratinglab.zip corpus_pipeline.py TABLES OUTPUT
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.llm.corpus import Corpus
from ratinglab.llm.decontamination import Decontaminator
from ratinglab.llm.expressions import text_or_empty
from ratinglab.llm.near_duplicates import drop_near_duplicates
from ratinglab.llm.personal_data import redact_personal_data
from ratinglab.llm.quality import QualityModel
from ratinglab.llm.tokenizer import ByteLevelBpe
from ratinglab.session import build_session
from ratinglab.sources.scratch import release_materialized, materialize_scoped

MIN_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the corpus labels.

    Texts are scored without truncation, and null is treated as empty. The threshold is inclusive,
    and all documents pass if there are no labels. Duplicate rows are kept or dropped together.
    Other columns pass through regardless of names or nulls, and empty input gives empty output.
    """
    corpus = Corpus(spark, sf_dir)
    return QualityModel.fit(corpus.documents, corpus.labels).keep_good(
        docs, MIN_QUALITY
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id from each cluster of near-duplicates.

    Texts are compared without truncation. Rows whose text is null or has no words are always kept,
    even if duplicated; other duplicate rows are reduced to one. Null ids sort last, and a hash of
    the text breaks ties between equal ids. Other columns pass through regardless of names or
    nulls, and empty input gives empty output.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the corpus benchmark.

    Texts are searched without truncation, and null and empty texts are kept. The containment
    threshold is inclusive. Duplicate rows are kept or dropped together. Other columns pass through
    regardless of names or nulls, and empty input gives empty output.
    """
    return Decontaminator(Corpus(spark, sf_dir).benchmark).drop_contaminated(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type, and update ``n_chars`` to match.

    All rows are kept, and duplicates are redacted identically. Texts are searched without
    truncation, and null and empty texts are unchanged. Overlapping spans are merged. Other columns
    pass through regardless of names or nulls, and empty input gives empty output.
    """
    return redact_personal_data(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to its text.

    Texts are encoded without truncation, and null or empty texts have no tokens. Each input row
    yields one output row, including duplicates and rows without an id, and empty input gives empty
    output. Other columns are dropped.
    """
    decoded_df = ByteLevelBpe(spark).round_trip(docs.select("doc_id", "text"))
    round_trips = (F.col("decoded") == text_or_empty().cast("binary")).alias(
        "round_trips"
    )
    return decoded_df.select("doc_id", "n_tokens", "token_ids", round_trips)


STAGES = [
    ("quality", keep_good),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``; return the materialized tokens."""
    docs = source_df = Corpus(spark, sf_dir).documents
    for _, stage in STAGES:
        previous_df = docs
        docs = materialize_scoped(spark, partial(stage, spark, docs, sf_dir))
        if previous_df is not source_df:
            release_materialized(previous_df)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the tokens")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
