"""Reports on a stored corpus, with one row per document.

Each function takes either a session and the corpus data directory, or the two corpus versions to
compare. Where a report can be expressed in plain SQL, the constant below it holds the equivalent
DuckDB query, and the tests compare the two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.llm.corpus import Corpus, in_fold
from ratinglab.llm.decontamination import UNSPACED_SCRIPT_PATTERN, Decontaminator
from ratinglab.llm.expressions import text_or_empty
from ratinglab.llm.fill_in_middle import FillInMiddle
from ratinglab.llm.fingerprints import Fingerprinter, as_hex
from ratinglab.llm.identifiers import IDENTIFIER_FORMATS
from ratinglab.llm.language_model import BloomLanguageModel
from ratinglab.llm.main_text import MainTextModel, generate_training_pages
from ratinglab.llm.manifest import Manifest
from ratinglab.llm.near_duplicates import near_duplicate_groups
from ratinglab.llm.neighbours import with_next_row
from ratinglab.llm.personal_data import find_personal_data
from ratinglab.llm.quality import QualityModel
from ratinglab.llm.sharding import assign_shards
from ratinglab.llm.spans import format_spans
from ratinglab.llm.tokenizer import ByteLevelBpe
from ratinglab.llm.toxicity import Lexicon
from ratinglab.sources.scratch import materialize

DECISION_THRESHOLD = 0.3


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, with one of five folds held out from training."""
    corpus = Corpus(spark, data_dir)
    held_out = in_fold(0, 5)
    model = QualityModel.fit(corpus.documents, corpus.labels.where(~held_out))
    return _to_predictions(model.score(corpus.documents), "quality_score", held_out)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with one of four folds held out from training."""
    corpus = Corpus(spark, data_dir)
    held_out = in_fold(2, 4)
    lexicon = Lexicon().fit(corpus.documents, corpus.labels.where(~held_out))
    return _to_predictions(lexicon.score(corpus.documents), "toxicity_score", held_out)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's model and unigram log10 probabilities, holding out one of five folds."""
    docs = _load_texts(spark, data_dir).withColumn("held_out", in_fold(1, 5))
    model = BloomLanguageModel.fit(docs.where("NOT held_out"))
    return model.score_with_baseline(docs).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.n_tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_log10").alias("base_score"),
        F.col("log10_probability").alias("score"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linked by a Jaccard similarity >= 0.85 on three-word shingles."""
    return near_duplicate_groups(
        _load_texts(spark, data_dir), threshold=0.85, shingle_words=3
    )


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]
    ) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * common >= 85 * (x.n + y.n - common)
), reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reach JOIN links ON other = a
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched items and maximum containment."""
    annotated = Decontaminator(Corpus(spark, data_dir).benchmark).annotate(
        _load_texts(spark, data_dir)
    )
    return annotated.select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("bigint").alias("n_items"),
        F.zeroifnull(F.array_max("matches.containment")).alias("containment"),
        F.array_join("matches.item_id", ",").alias("item_ids"),
    )


BENCHMARK_LEAKS_SQL = rf"""
WITH split AS (
    SELECT side, id, regexp_extract_all(
        regexp_replace(lower(text), '{UNSPACED_SCRIPT_PATTERN}', ' \0 ', 'g'), '[\pL\pM\pN]+') AS words
    FROM (SELECT 'document' AS side, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM split WHERE side = 'item' AND len(words) > 0
), shingles AS (
    SELECT DISTINCT side, id, unnest(
        [array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]
    ) AS shingle
    FROM split JOIN widths ON side = 'document' OR width = least(len(words), 5)
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS n
    FROM shingles WHERE side = 'item'
), found AS (
    SELECT id AS doc_id, item_id, count(*) / n AS share
    FROM shingles JOIN items USING (shingle) WHERE side = 'document'
    GROUP BY id, item_id, n HAVING share >= 0.8
)
SELECT doc_id, count(item_id) > 0 AS contaminated, count(item_id) AS n_items,
    coalesce(max(share), 0) AS containment,
    coalesce(string_agg(item_id, ',' ORDER BY item_id), '') AS item_ids
FROM documents LEFT JOIN found USING (doc_id) GROUP BY doc_id
"""


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the format-matched ones."""

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("formal_spans", lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    return find_personal_data(_load_texts(spark, data_dir)).select(
        "doc_id",
        *(count_spans(fmt.kind).alias(f"n_{fmt.kind}") for fmt in IDENTIFIER_FORMATS),
        F.sha2(format_spans(F.col("formal_spans")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    return (
        ByteLevelBpe(spark)
        .round_trip(_load_texts(spark, data_dir))
        .select(
            "doc_id",
            "n_tokens",
            F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
            F.sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def fingerprinted_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``text`` and ``fingerprint``, with the next row's values in ``next``."""
    docs = _load_texts(spark, data_dir).withColumn("text", text_or_empty())
    return with_next_row(Fingerprinter().add_to(docs), "text", "fingerprint")


def compare_edits(neighbours: DataFrame) -> DataFrame:
    """Compute the similarity of each ``fingerprinted_neighbours`` row to its ``edited`` text.

    The similarity to the next document is included as a baseline for unrelated texts.
    """
    fingerprinter = Fingerprinter()
    return neighbours.withColumn(
        "edited_fingerprint", fingerprinter.fingerprint("edited")
    ).select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_hex("fingerprint").alias("fingerprint"),
        as_hex("edited_fingerprint").alias("edited_fingerprint"),
        fingerprinter.similarity("fingerprint", "edited_fingerprint").alias(
            "near_edited"
        ),
        fingerprinter.similarity("fingerprint", "next.fingerprint").alias("near_next"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot and checksum, for 16 shards balanced by row count."""
    doc_stats = _load_texts(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    return assign_shards(materialize(doc_stats)).select(
        *doc_stats.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's infilling split, with digests of the output and the restored text."""
    infilling = FillInMiddle()
    return infilling.restore(infilling.transform(_load_texts(spark, data_dir))).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )


INFILLING_EXAMPLES_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units,
        [('0x' || sha256('42:' || doc_id)[i:i + 7])::BIGINT FOR i IN [1, 9, 17, 25]] AS draws
    FROM documents
), cut AS (
    SELECT *, len(units) AS n, list_sort([draws[1] % (n + 1), draws[2] % (n + 1)]) AS cuts,
        CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR draws[3] % 100 >= 50
            THEN 'plain' WHEN draws[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM split
), parts AS (
    SELECT *, concat(array_to_string(units[1:cuts[1]], '')) AS head,
        concat(array_to_string(units[cuts[1] + 1:cuts[2]], '')) AS middle,
        concat(array_to_string(units[cuts[2] + 1:n], '')) AS tail
    FROM cut
)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(head)) AS prefix_chars,
    if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN concat('<P>', head, '<S>', tail, '<M>', middle)
        WHEN 'spm' THEN concat('<S>', tail, '<P>', head, '<M>', middle)
        ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM parts
"""


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text with a model trained on the pages' own prose."""
    pages = Corpus(spark, data_dir).pages
    extracted = MainTextModel.fit(generate_training_pages(pages)).extract(pages)
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def audit_copy(docs: DataFrame, copy: DataFrame) -> DataFrame:
    """Verify ``copy`` against the manifest of ``docs``, returning digests and status per document."""
    proof = F.sha2(F.array_join("siblings", ""), 256).alias("proof_sha256")
    results = Manifest.build(docs).verify(copy)
    return results.select(
        "doc_id", "leaf", "subroot", "root", proof, "folded_root", "verified"
    )


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).documents.select("doc_id", "text")


def _to_predictions(scored: DataFrame, score_col: str, held_out: Column) -> DataFrame:
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col(score_col).alias("score"),
        (F.col(score_col) >= DECISION_THRESHOLD).cast("int").alias("predicted"),
    )
