"""Extraction of candidate passages that may match a licence template, from anywhere in a text.

A passage is a run of template bigrams, so detection is independent of line breaks and language. By
the Cauchy-Schwarz inequality, its squared cosine similarity with a template is at most the fraction
of that template's squared norm contributed by its terms. A run is pruned only if its terms, each
taken at its maximum normalised weight in any template, cannot reach the minimum similarity.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.expressions import let
from ratinglab.llm.sieve import TOP_LEVEL, Sieve

# Consecutive non-template bigrams allowed in a run: none, enough for a comment marker, and enough
# for a copyright holder's name.
_GAPS = (0, 4, 16)
_CONTEXT_WORDS = 3
_WORD = r"\p{L}++|[0-9]++(?:\.[0-9]++)?"
_CLAUSE_END = r"[.;]\s|[(\n]"


def normalise_license_text(text: Column) -> Column:
    """Lower-case a text and replace "licence" with "license"."""
    return F.replace(F.lower(text), F.lit("licence"), F.lit("license"))


def extract_words(text: Column) -> Column:
    """Tokenise a text into words and version numbers."""
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def terms_of(words: Column) -> Column:
    """Return the unigrams and bigrams of an array of words."""
    bigrams = F.transform(words, lambda word, index: _bigram_at(words, index))
    return F.concat(words, F.filter(bigrams, F.isnotnull))


@dataclass(frozen=True)
class PassageFinder:
    """Finds candidate passages. ``weights`` bounds each term's normalised template weight."""

    weights: Sieve
    least_level: float
    single_words_suffice: bool

    @classmethod
    def of(cls, postings: DataFrame, min_similarity: float) -> "PassageFinder":
        """Build a finder from the templates' inverted index of ``term`` and ``uses`` columns."""
        max_weight = F.array_max(
            F.transform("uses", lambda posting: posting["weight"] / posting["length"])
        )
        level = F.least(F.ceil(TOP_LEVEL * max_weight), F.lit(TOP_LEVEL))
        high_weight_unigrams = postings.where(
            ~F.col("term").contains(" ") & (max_weight >= min_similarity)
        )
        weights = Sieve.of(postings, F.col("term"), level)
        return cls(
            weights, TOP_LEVEL * min_similarity, not high_weight_unigrams.isEmpty()
        )

    def passages(self, text: Column) -> Column:
        """Return the original text of candidate runs at the largest gap, with some context."""

        def extract_passages(runs: Column) -> Column:
            def join_runs(raw_tokens: Column) -> Column:
                return F.transform(
                    runs, lambda run: _join_run(raw_tokens, run, "", _CONTEXT_WORDS)
                )

            raw_tokens = F.regexp_extract_all(
                text, F.lit(rf"(?:{_WORD})[^\p{{L}}0-9]*+"), 0
            )
            return F.when(
                F.size(runs) > 0, F.array_distinct(let(raw_tokens, join_runs))
            )

        return let(
            let(extract_words(text), lambda words: self._runs(words, _GAPS[-1:])),
            extract_passages,
        )

    def windows(self, passage: Column) -> Column:
        """Return the words of each candidate run in a passage or its clauses, for all gap sizes."""

        def extract_windows(words: Column) -> Column:
            return F.transform(
                self._runs(words, _GAPS), lambda run: _join_run(words, run, " ")
            )

        segments = F.array_append(F.split(passage, _CLAUSE_END), passage)
        segment_windows = F.transform(
            segments, lambda segment: let(extract_words(segment), extract_windows)
        )
        return F.array_distinct(F.flatten(segment_windows))

    def _runs(self, words: Column, gaps: tuple[int, ...]) -> Column:
        """Return the first and last word index of each run that may reach minimum similarity."""

        def find_runs(match_positions: Column) -> Column:
            def find_runs_for_gap(gap: Column) -> Column:
                def find_boundaries(direction: int) -> Column:
                    def is_boundary(position: Column, index: Column) -> Column:
                        distance = F.abs(
                            position - F.get(match_positions, index + direction)
                        )
                        return F.coalesce(distance > gap + 1, F.lit(True))

                    return F.filter(match_positions, is_boundary)

                return F.zip_with(
                    find_boundaries(-1),
                    find_boundaries(1),
                    lambda first, last: F.array(first, last + 1),
                )

            return F.flatten(F.transform(F.lit(list(gaps)), find_runs_for_gap))

        def is_candidate(run: Column) -> Column:
            terms = F.array_distinct(let(_part(words, run), terms_of))
            levels = F.transform(terms, self.weights.level)
            sum_of_squares = F.aggregate(
                levels, F.lit(0.0), lambda acc, level: acc + level * level
            )
            return sum_of_squares >= self.least_level**2

        def get_match_position(word: Column, index: Column) -> Column:
            return F.when(self.weights.may_hold(_bigram_at(words, index)), index)

        runs = let(
            F.filter(F.transform(words, get_match_position), F.isnotnull), find_runs
        )
        if self.single_words_suffice:
            runs = F.concat(
                runs, F.transform(words, lambda word, index: F.array(index, index))
            )
        return F.filter(runs, is_candidate)


def _bigram_at(words: Column, index: Column) -> Column:
    return F.concat(F.get(words, index), F.lit(" "), F.get(words, index + 1))


def _part(values: Column, run: Column, margin: int = 0) -> Column:
    """Return a run's elements plus a margin, without copying the whole array as ``slice`` does."""
    return F.transform(
        F.sequence(run[0] - margin, run[1] + margin), lambda index: F.get(values, index)
    )


def _join_run(values: Column, run: Column, separator: str, margin: int = 0) -> Column:
    return F.array_join(_part(values, run, margin), separator)
