"""Toxicity scoring with a weighted lexicon, matched with Aho-Corasick on normalised text.

Normalisation reverses common obfuscations: homoglyphs, accents, invisible characters and leetspeak.
The lexicon can be supplied directly or extended from labelled documents.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.llm.batches import map_texts
from ratinglab.llm.corpus import labelled_examples
from ratinglab.llm.expressions import with_struct_fields
from ratinglab.llm.folding import normalise_text, is_equivalent_spelling, skeleton
from ratinglab.sources.filesystem import RemotePath
from ratinglab.sources.scratch import release_materialized, materialize
from ratinglab.sources.versioned import VersionStore, committing

MAX_EXAMPLES = 50_000
MAX_TERMS = 1_000_000
STEM_LENGTHS = range(4, 9)

# Seed lexicon of general English abuse. Terms that are rarely benign have higher weights.
# A trailing * matches any suffix.
DEFAULT_TERMS = {
    **dict.fromkeys(
        ["asshole*", "bastard*", "bitch*", "cretin*", "dickhead*", "dumbass*"], 1.0
    ),
    **dict.fromkeys(
        ["fuck*", "idiot*", "imbecile*", "moron*", "scumbag*", "wanker*"], 1.0
    ),
    **dict.fromkeys(["drop dead", "go to hell", "kill yourself", "piece of shit"], 1.0),
    **dict.fromkeys(
        ["jerk", "loser", "losers", "scum", "shit*", "shut up", "stupid"], 0.7
    ),
    **dict.fromkeys(
        ["clown", "disgusting", "dumb", "pathetic", "trash", "worthless"], 0.5
    ),
}

# Allowlist of benign phrases. Term matches inside them are ignored.
DEFAULT_EXCEPTIONS = (
    "circus clown",
    "clown fish",
    "drop dead gorgeous",
    "dumb luck",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
)

_LENGTH_PRIOR = 25
_MAX_INTENSITY = 0.3
_CURVE_STEPS = 500
_MIN_TOXIC_SHARE = 0.5
_MIN_WEIGHT = 0.05
# Prior log odds against a term being toxic.
_LOG_ODDS_AGAINST = 10.0
_METRICS_TYPE = "struct<toxic_hits: bigint, toxic_weight: double, n_words: bigint>"


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, allowlisted phrases, and a logistic calibration from hits to a probability.

    A text's intensity is its total hit weight, minus the ``background`` weight per word expected in
    clean text, divided by the square root of its smoothed word count. This keeps a single hit from
    flagging a long document without letting surrounding text dilute a heavily toxic passage. The
    score is the logistic function of ``intercept + slope * intensity``.
    """

    terms: Mapping[str, float] = field(default_factory=DEFAULT_TERMS.copy)
    exceptions: Sequence[str] = DEFAULT_EXCEPTIONS
    background: float = 0.0
    intercept: float = -4.0
    slope: float = 36.0

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "toxic",
        max_examples: int = MAX_EXAMPLES,
    ) -> "Lexicon":
        """Return a lexicon extended with discriminative words and stems, and calibrated on labels.

        Training uses the full text of at most ``max_examples`` documents labelled 0 or 1. The
        lexicon is returned unchanged unless both classes are present.
        """
        examples = labelled_examples(docs, labels, label_column, max_examples)
        lexicon = self
        if examples.select("label").distinct().count() > 1:
            lexicon = replace(
                self, terms={**self.terms, **_select_discriminative_terms(examples)}
            )
            lexicon = lexicon._calibrated(examples)
        release_materialized(examples)
        return lexicon

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``toxic_hits``, ``toxic_weight``, ``n_words``, and ``toxicity_score`` from 0 to 1.

        Every occurrence of a term counts, in texts of any length. If several terms match at the
        same word, only the highest weight counts. Null or empty text has no hits and an intensity
        of 0. Duplicate rows get identical scores, and empty input gives empty output. Other columns
        are preserved unless they share a name with an output column.
        """
        automaton_bc = docs.sparkSession.sparkContext.broadcast(self._automaton())

        def compute_metrics(texts: pa.Array) -> pa.Array:
            metrics = (
                _compute_hit_metrics(automaton_bc.value, text)
                for text in texts.to_pylist()
            )
            hits, weights, n_words = zip(*metrics)
            names = ["toxic_hits", "toxic_weight", "n_words"]
            return pa.StructArray.from_arrays(
                [hits, np.array(weights, float), n_words], names
            )

        intensity = _intensity(F.col("toxic_weight"), F.col("n_words"), self.background)
        score = 1 / (1 + F.exp(-self.intercept - self.slope * intensity))
        with_metrics = with_struct_fields(
            docs, map_texts(docs, compute_metrics, _METRICS_TYPE)
        )
        return with_metrics.withColumn("toxicity_score", score)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the lexicon as human-readable JSON in the next version of ``path``."""
        versions = VersionStore(spark, path)
        with committing(spark, versions.folder(versions.next())) as folder:
            content = json.dumps(asdict(self), ensure_ascii=False, indent=1)
            RemotePath(spark, f"{folder}/lexicon.json").write_text(content)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Lexicon":
        """Load the latest committed version of a saved lexicon."""
        json_path = RemotePath(
            spark, f"{VersionStore(spark, path).find()}/lexicon.json"
        )
        return cls(**json.loads(json_path.read_text()))

    def _automaton(self) -> ahocorasick.Automaton:
        """Build an automaton that maps each skeleton to its (pattern, weight) pairs.

        Spaces in a pattern mark word boundaries. A weight of None marks an allowlisted phrase.
        """
        automaton = ahocorasick.Automaton()
        for phrase, weight in [
            *self.terms.items(),
            *dict.fromkeys(self.exceptions).items(),
        ]:
            if normalised := normalise_text(phrase):
                pattern = (
                    f" {normalised}" if phrase.endswith("*") else f" {normalised} "
                )
                entries = automaton.get(skeleton(pattern), [])
                automaton.add_word(skeleton(pattern), [*entries, (pattern, weight)])
        automaton.make_automaton()
        return automaton

    def _calibrated(self, examples: DataFrame) -> "Lexicon":
        """Estimate the background rate and refit the logistic coefficients.

        The current coefficients are used as the prior.
        """
        metrics = (
            self.score(examples).select("label", "toxic_weight", "n_words").toArrow()
        )
        labels, weights, n_words = (column.to_numpy() for column in metrics.columns)
        background = weights[labels == 0].sum() / max(1, n_words[labels == 0].sum())
        design = np.column_stack(
            [np.ones(len(labels)), _intensity(weights, n_words, background)]
        )
        prior = np.array([self.intercept, self.slope])
        precision = np.diag(4 / np.maximum(prior**2, 1))
        coef = np.zeros(2)
        for _ in range(_CURVE_STEPS):
            # The Jaakkola-Jordan bound on the curvature guarantees that no step overshoots.
            half_z = design @ coef / 2
            bound = np.tanh(np.abs(half_z) + 1e-9) / (np.abs(half_z) + 1e-9) / 4
            gradient = design.T @ (labels - 0.5 - np.tanh(half_z) / 2) - precision @ (
                coef - prior
            )
            coef += np.linalg.solve(design.T * bound @ design + precision, gradient)
        intercept, slope = coef.tolist()
        return replace(
            self, background=float(background), intercept=intercept, slope=slope
        )


def _intensity[T: (Column, np.ndarray)](weight: T, n_words: T, background: float) -> T:
    """Return the length-normalised hit weight in excess of the background.

    The value saturates so that a few mislabelled outliers cannot flatten the fitted curve.
    """
    excess = (weight - background * n_words) / (n_words + _LENGTH_PRIOR) ** 0.5
    return excess / (1 + (excess / _MAX_INTENSITY) ** 2) ** 0.5


def _compute_hit_metrics(
    automaton: ahocorasick.Automaton, text: str
) -> tuple[int, float, int]:
    """Return the hit count, total hit weight and word count of a text."""
    padded = f" {normalise_text(text)} "
    weights: dict[int, float] = {}
    allowlisted_offsets: set[int] = set()
    for end, candidates in automaton.iter(skeleton(padded)) if len(automaton) else ():
        for pattern, weight in candidates:
            start = end - len(pattern) + 1
            if not is_equivalent_spelling(padded[start : end + 1], pattern):
                continue
            if weight is None:
                allowlisted_offsets.update(range(start, end))
            else:
                weights[start] = max(weight, weights.get(start, 0.0))
    hits = [
        weight for start, weight in weights.items() if start not in allowlisted_offsets
    ]
    return len(hits), sum(hits), 0 if padded.isspace() else padded.count(" ") - 1


def _select_discriminative_terms(examples: DataFrame) -> dict[str, float]:
    """Return terms that occur mostly in toxic documents, weighted by effect size and confidence.

    The evidence is the log-likelihood ratio against the base rate, which is the toxic documents'
    share of all term occurrences. Only occurrences in distinct contexts contribute, so duplicate
    documents do not inflate it.
    """
    counts = materialize(_term_counts(examples))
    n, n_toxic = F.col("n"), F.col("n_toxic")
    base_rate = counts.agg((F.sum(n_toxic) + 1) / (F.sum(n) + 2)).first()[0] or 0.5

    def log_ratio(count: Column, expected_share: float) -> Column:
        return count * F.log(F.greatest(count, F.lit(1)) / n / expected_share)

    diversity = F.bit_count("contexts") / F.greatest(n_toxic, F.lit(1))
    evidence = diversity * (
        log_ratio(n_toxic, base_rate) + log_ratio(n - n_toxic, 1 - base_rate)
    )
    excess = (n_toxic / n - base_rate) / (1 - base_rate)
    weight = excess**2 / (1 + F.exp(_LOG_ODDS_AGAINST - evidence))
    is_predictive = (n_toxic >= max(_MIN_TOXIC_SHARE, base_rate) * n) & (
        weight >= _MIN_WEIGHT
    )
    selected = counts.where(is_predictive).select("term", weight).take(MAX_TERMS + 1)
    release_materialized(counts)
    if len(selected) > MAX_TERMS:
        raise ValueError(
            f"over {MAX_TERMS} terms are too many to broadcast; use fewer examples"
        )
    return dict(sorted(selected))


def _term_counts(examples: DataFrame) -> DataFrame:
    """Return ``n``, ``n_toxic`` and a bitmask of hashed toxic ``contexts`` per word and stem."""

    def normalise(texts: pa.Array) -> pa.Array:
        return pa.array(
            [normalise_text(text) for text in texts.to_pylist()], pa.string()
        )

    def aggregate_by_term(df: DataFrame) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in ("n", "n_toxic"))
        return df.groupBy("term").agg(*totals, F.bit_or("contexts").alias("contexts"))

    occurrences = (
        examples.withColumn(
            "words", F.split(map_texts(examples, normalise, "string"), " ")
        )
        .selectExpr(
            "label",
            "inline(arrays_zip(words, array_prepend(words, ''))) AS (term, last)",
        )
        .where("term != ''")
        .selectExpr(
            "term",
            "1 AS n",
            "label AS n_toxic",
            "shiftleft(bigint(label), hash(last)) AS contexts",
        )
    )
    word = F.col("term")
    stems = (
        F.when(F.length(word) >= length, F.concat(word.substr(1, length), F.lit("*")))
        for length in STEM_LENGTHS
    )
    terms = aggregate_by_term(occurrences).withColumn(
        "term", F.explode(F.array(word, *stems))
    )
    return aggregate_by_term(terms.dropna())
