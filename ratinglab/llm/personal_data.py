"""PII detection by bootstrapped contextual pattern extraction, using only DataFrame operations.

Identifiers with a known format are the seeds. Their surrounding words become lexical patterns such
as ``call me _``, and patterns and instances are then scored iteratively (Agichtein and Gravano,
2000; Pantel and Pennacchiotti, 2006): a pattern is scored by the instances it extracts, and an
instance by its best pattern. High-confidence patterns then detect identifiers that match no known
format, such as a phone number without a country code.

Each pattern is scored twice: on all tokens in its slot, and on code tokens only. This lets
``call _`` be trusted for numbers even though it is mostly followed by "me".
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.llm.expressions import (
    literal_dataframe,
    row_key,
    unique_column_name,
    text_or_empty,
)
from ratinglab.llm.identifiers import formal_spans
from ratinglab.llm.mentions import (
    find_code_mentions,
    find_listed_mentions,
    exact_value_pattern,
    find_plain_mentions,
)
from ratinglab.llm.spans import SPANS_TYPE, sort_spans, mask_spans
from ratinglab.operators.joins import HotKeys, lookup
from ratinglab.operators.relational import append_rows
from ratinglab.sources.scratch import materialize, materialize_scoped

# Prefix for the kind of a span detected from context alone, e.g. likely_phone.
DISCOVERED_PREFIX = "likely_"

# Initially trusted patterns, for kinds that have no known format to provide seeds.
# The slot _ matches any token; # matches only a code (a token with a digit or an at sign).
SEED_PATTERNS = {
    "credential": (
        *("password = _", "password : _", "password #", "password is #"),
        *("api key = _", "api key : _", "api key #"),
        *("token = _", "token : #", "secret = _", "secret : #"),
    ),
    "national_id": ("ssn #", "security number #", "passport number #", "passport no #"),
    "account": ("iban #", "account number #", "account no #"),
}

# Pseudo-count added to each pattern's instance count, so a few matches cannot make it trusted.
_CONFIDENCE_SMOOTHING = 2
# Fraction of a pattern's confidence passed on to its instances; limits drift across rounds.
_CONFIDENCE_DECAY = 0.95
_PATTERN_KEYS = ("pattern", "codes_only")


@dataclass(frozen=True)
class BootstrapConfig:
    """Seeds and stopping criteria for pattern bootstrapping.

    ``seeds`` optionally lists known identifiers as ``value`` and ``kind``, in addition to those
    with a known format. They are matched regardless of length or shape, and may be multi-word.
    """

    seeds: DataFrame | None = None
    seed_patterns: Mapping[str, tuple[str, ...]] = field(
        default_factory=SEED_PATTERNS.copy
    )
    rounds: int = 3
    min_confidence: float = 0.7

    def learn_patterns(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the trusted patterns learned from ``docs`` and all mentions they can extract.

        Each ``pattern`` has a ``kind``, a ``confidence`` and a ``codes_only`` flag. The confidence
        is the mean, over its distinct instances, of each instance's confidence in that kind, so a
        line repeated in a third of the corpus counts once. Ties between kinds go to the name that
        sorts last. A plain word that is not a seed value adds no support, since being someone's
        password says nothing about its other occurrences.

        A graph of all tokens would be many times larger than the texts. Plain words can only lower
        a confidence, so they are fetched only for patterns that reach the threshold without them.
        """
        initial = trusted = materialize(self._given_patterns(docs.sparkSession))
        searched = initial.where("NOT codes_only").select("pattern")
        mention_dfs = [find_code_mentions(docs), find_plain_mentions(docs, searched)]
        if self.seeds is not None:
            mention_dfs.append(
                find_listed_mentions(docs, self.seeds.select("value", "kind").dropna())
            )
        mentions = materialize(append_rows(*mention_dfs))
        graph = _MentionGraph(mentions)
        for _ in range(self.rounds):
            predictions = graph.guesses(trusted)
            learned = graph.confident_patterns(predictions, self.min_confidence)
            new_patterns = materialize(
                learned.where("NOT codes_only").select("pattern").subtract(searched)
            )
            if not new_patterns.isEmpty():
                searched = searched.union(new_patterns)
                mentions = mentions.union(
                    materialize(find_plain_mentions(docs, new_patterns))
                )
                graph = _MentionGraph(mentions)
                learned = graph.confident_patterns(predictions, self.min_confidence)
            previous = trusted
            trusted = materialize(
                _most_confident(append_rows(learned, initial), *_PATTERN_KEYS)
            )
            if trusted.subtract(previous).isEmpty():
                break
        return trusted, mentions

    def _given_patterns(self, spark: SparkSession) -> DataFrame:
        pairs = [
            (pattern, kind)
            for kind, patterns in self.seed_patterns.items()
            for pattern in patterns
        ]
        rows = [
            (pattern.replace("#", "_"), "#" in pattern, 1.0, kind)
            for pattern, kind in pairs
        ]
        schema = "pattern string, codes_only boolean, confidence double, kind string"
        context_patterns = literal_dataframe(spark, rows, schema)
        if self.seeds is None:
            return context_patterns
        value_patterns = self.seeds.select(
            exact_value_pattern("value"), F.lit(False), F.lit(1.0), "kind"
        )
        return context_patterns.union(value_patterns).dropna()


def find_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add ``formal_spans`` (matches of known formats) and ``spans`` (all detected spans).

    Both are arrays of ``kind``, ``start`` and ``end``, sorted by start, with format matches first
    on ties. Patterns are learned from all of ``docs``, and texts are never truncated. Null or empty
    texts have no spans, duplicate rows get the same spans, ids may be null or non-unique, and empty
    input gives empty output. Other columns are preserved unless they share an output column's name.
    """
    return _with_spans(docs, bootstrap, "formal_spans", "spans")


def redact_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each span in ``text`` with its kind in brackets, keeping all rows and columns.

    Spans are detected as in ``find_personal_data``, and null texts stay null. If an ``n_chars``
    column exists, it is updated to the new length of each redacted text.
    """
    spans_col = unique_column_name(docs, "spans")
    annotated = _with_spans(docs, bootstrap, spans_col, spans_col)
    redacted = annotated.withColumn("text", mask_spans(F.col("text"), F.col(spans_col)))
    if length_type := dict(docs.dtypes).get("n_chars"):
        length = F.when(F.size(spans_col) > 0, F.length("text").cast(length_type))
        redacted = redacted.withColumn("n_chars", F.coalesce(length, "n_chars"))
    return redacted.drop(spans_col)


class _MentionGraph:
    """A materialized bipartite graph between distinct mention values and their patterns."""

    def __init__(self, mentions: DataFrame):
        edges = mentions.select(
            "value", "is_code", "kind", F.explode("patterns").alias("pattern")
        )
        self._edges = materialize(edges.distinct())
        self._hot_keys = HotKeys(self._edges)

    def guesses(self, trusted: DataFrame) -> DataFrame:
        """Predict a kind (``guess``) and confidence (``trust``) per unlabelled code or seed value."""
        is_eligible = F.col("is_code") | F.col("pattern").startswith('"')
        extracted = _match_trusted_patterns(
            self._edges.where(is_eligible), trusted, self._hot_keys
        )
        return materialize(
            _most_confident(extracted, "value").toDF("value", "trust", "guess")
        )

    def confident_patterns(
        self, predictions: DataFrame, min_confidence: float
    ) -> DataFrame:
        """Return patterns whose ``confidence`` in their best-supported ``kind`` meets the minimum."""
        codes_only_flags = F.array_distinct(F.array(F.lit(False), "is_code"))
        votes = lookup(
            self._edges, predictions, "value", hot_keys=self._hot_keys
        ).select(
            "pattern",
            F.explode(codes_only_flags).alias("codes_only"),
            F.coalesce("kind", "guess").alias("kind"),
            F.when(F.isnull("kind"), _CONFIDENCE_DECAY * F.col("trust"))
            .otherwise(1.0)
            .alias("vote"),
        )
        by_kind = votes.groupBy(*_PATTERN_KEYS, "kind").agg(
            F.round(F.sum("vote"), 9).alias("support"), F.count("*").alias("n")
        )
        scored = by_kind.groupBy(*_PATTERN_KEYS).agg(
            (F.max("support") / (F.sum("n") + _CONFIDENCE_SMOOTHING)).alias(
                "confidence"
            ),
            F.max(F.struct("support", "kind"))["kind"].alias("kind"),
        )
        return materialize(scored.where(F.col("confidence") >= min_confidence))


def _with_spans(
    docs: DataFrame, bootstrap: BootstrapConfig, formal_col: str, spans_col: str
) -> DataFrame:
    """Add the format-matched spans as ``formal_col`` and all spans as ``spans_col``."""
    key_col = unique_column_name(docs, "key")
    discovered_col = unique_column_name(docs, "extra")

    def discover_spans() -> DataFrame:
        return _discovered_spans(*bootstrap.learn_patterns(docs)).toDF(
            key_col, discovered_col
        )

    discovered = materialize_scoped(docs.sparkSession, discover_spans)
    keyed = docs.withColumn(key_col, row_key())
    annotated = keyed.withColumn(formal_col, formal_spans(text_or_empty()))
    joined = lookup(annotated, discovered, key_col, hot_keys=HotKeys(keyed))
    extra_spans = F.coalesce(discovered_col, F.array().cast(SPANS_TYPE))
    return joined.withColumn(
        spans_col, sort_spans(F.concat(formal_col, extra_spans))
    ).drop(key_col, discovered_col)


def _match_trusted_patterns(
    occurrences: DataFrame, trusted: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Join occurrences with no known kind to trusted patterns, respecting ``codes_only``."""
    unlabelled = occurrences.where(F.isnull("kind")).drop("kind")
    matched = lookup(unlabelled, trusted, "pattern", "inner", hot_keys=hot_keys)
    return matched.where("is_code OR NOT codes_only")


def _most_confident(df: DataFrame, *keys: str) -> DataFrame:
    best = F.max(F.struct("confidence", "kind")).alias("best")
    return df.groupBy(*keys).agg(best).select(*keys, "best.*")


def _discovered_spans(trusted: DataFrame, mentions: DataFrame) -> DataFrame:
    """Collect spans that match a trusted pattern but no known format, per document that has any."""
    occurrences = mentions.withColumn("pattern", F.explode("patterns")).drop(
        "patterns", "value"
    )
    spans = _most_confident(
        _match_trusted_patterns(occurrences, trusted, HotKeys(occurrences)),
        "row_key",
        "start",
        "end",
    )
    span = F.struct(
        F.concat(F.lit(DISCOVERED_PREFIX), "kind").alias("kind"), "start", "end"
    )
    return spans.groupBy("row_key").agg(F.sort_array(F.collect_list(span)))
