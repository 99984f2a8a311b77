"""Extract candidate identifier tokens from text, along with the patterns that match each one.

Tokens are delimited by whitespace and exclude surrounding punctuation. A token is a code if it
contains a digit or an at sign. Each mention has the ``row_key`` of its document, ``start`` and
``end`` offsets, a ``value``, an ``is_code`` flag, a ``kind`` (if its format identifies one) and
its ``patterns``.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial
from itertools import chain, groupby
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.columns import ColumnOrName
from ratinglab.llm.expressions import let, row_key, prefix_scan
from ratinglab.llm.identifiers import identifier_kind, may_hold_identifier
from ratinglab.llm.sieve import Sieve
from ratinglab.llm.spans import matches

# Kana and Han are written without spaces, so each character is treated as a word and a token.
_UNSPACED = r"\u3040-\u30ff\u3400-\u9fff"
_LETTER = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED}]]"
_WORD = rf"{_LETTER}++|[{_UNSPACED}]"

_SPACE = rf"\s\p{{Z}}\ufeff、。，：；{_UNSPACED}"
_CLOSING = r"""[.,;:!?)\]}>"'”’»…`]"""
_END = rf"""{_CLOSING}++(?:[{_SPACE}]|\z)|["'][,;:)\]}}>]|[?&;,]["']?[A-Za-z_]++="""
_REST = rf"(?:{_LETTER}++|(?!{_END})(?:{_CLOSING}++|[^{_SPACE}]))"
_NO_BRACKET = r"""(?![()\[\]{}<>"'“‘«`,;])"""
_TOKEN_KINDS = {
    "plain word": r"[a-z]++(?= )",
    "sign or character": rf"[=:{_UNSPACED}]",
    "grouped number": rf"(?:\+|\((?=[0-9]++\) ?[0-9]))?[0-9](?:[ ().-]{{0,2}}[0-9])*+{_REST}*+",
    "assigned value": rf"""(?<== ?["']?)(?!["']){_REST}++[!?]*+""",
    "assigned name": r"[A-Za-z_-][\w.-]*+(?==[^=])|[A-Za-z_]{3,}+(?=:)",
    "punctuation": rf"{_CLOSING}++(?=[{_SPACE}]|\z)",
    "any other": rf"{_NO_BRACKET}{_REST}++",
    "long run of marks": rf"{_CLOSING}{{8,}}+",
}
_TOKEN = "|".join(_TOKEN_KINDS.values())
_SIGNS = ["=", ":"]

_GAP = rf"[^\p{{L}}\p{{M}}\p{{N}}{_UNSPACED}]*+"
_WORD_EDGE = "(?:(?<![a-z])|(?![a-z]))"
_LONG_SLOT = 64
_PATTERNS_SOUGHT_AS_PHRASES = 20_000
_FEW_ANCHORS = 16
_BRANCHING_DEPTH = 12

# Neither a token nor its lookarounds can cross a space between two letters. Text is split into
# chunks ("pieces") at every third such space, so adjacent chunks hold all the context for a token.
_PIECE = r"(?s)(?>.*?\p{L} (?=\p{L})){3}|.++"
_PIECE_MARK, _PHRASE_MARK = "\f", "\v"

Test = Callable[[Column], Column]


def find_code_mentions(docs: DataFrame) -> DataFrame:
    """Return a mention for every code token in the documents."""
    candidate_docs = docs.where(may_hold_identifier(F.col("text")))
    return _extract_mentions_in_chunks(
        candidate_docs,
        partial(_matching_indexes, may_hold_identifier),
        may_hold_identifier,
    )


def find_plain_mentions(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return the non-code tokens that match any stored pattern, with a few false positives."""
    prefilter = _build_pattern_prefilter(patterns)
    pattern_sides = _collect_pattern_sides(patterns)

    def passes_prefilter(text: Column) -> Column:
        return let(F.lower(text), prefilter)

    def select_chunks(pieces: Column) -> Column:
        match_indexes = (
            _matching_indexes(passes_prefilter, pieces)
            if pattern_sides is None
            else _phrase_match_indexes(pattern_sides, pieces)
        )
        return F.array_distinct(
            F.flatten(F.transform(match_indexes, lambda i: F.array(i - 1, i, i + 1)))
        )

    mentions = _extract_mentions_in_chunks(
        docs.where(passes_prefilter(F.col("text"))), select_chunks, _is_plain_token
    )
    return mentions.where(
        F.exists("patterns", Sieve.of(patterns, F.col("pattern")).may_hold)
    )


def find_listed_mentions(docs: DataFrame, values: DataFrame) -> DataFrame:
    """Return every occurrence of the words of a listed ``value``, within or across tokens."""
    words = _words("value")
    widths = [n for (n,) in values.select(F.size(words)).distinct().collect() if n]
    first_word_filter = Sieve.of(values, F.get(words, 0))
    value_filter = Sieve.of(values, exact_value_pattern("value"))
    mentions = _extract_mentions(docs, _WORD, first_word_filter.may_hold, widths or [1])
    return mentions.where(value_filter.may_hold(exact_value_pattern("value")))


def exact_value_pattern(value: ColumnOrName) -> Column:
    """Return the pattern matching only this value, used to match listed values to mentions."""
    return F.concat(F.lit('"'), _instance_key(value), F.lit('"'))


def _is_plain_token(token: Column) -> Column:
    return ~token.rlike(rf"[0-9@]|\A(?:=|{_CLOSING}++)\z")


def _build_pattern_prefilter(patterns: DataFrame) -> Test:
    """Build a predicate that rejects lowercase text only if no plain token matches any pattern.

    Patterns are matched as phrases in a single regex scan. If there are only a few, the scan is
    limited to texts containing the longest word (the anchor) of some pattern. If there are too many
    to collect to the driver, each word of the text is looked up among the anchors instead.
    """
    pattern_sides = _collect_pattern_sides(patterns)
    if pattern_sides is not None:
        phrase_regex = _build_phrase_regex(pattern_sides)
        longest_words = sorted(
            {max(chain(*sides), key=len, default="") for sides in pattern_sides}
        )
        if len(longest_words) > _FEW_ANCHORS:
            return lambda text: text.rlike(phrase_regex)
        anchors = F.lit(longest_words).cast("array<string>")
        return lambda text: F.exists(anchors, text.contains) & text.rlike(phrase_regex)
    words_with_length = F.transform(
        _words(F.lower("pattern")), lambda word: F.struct(F.length(word), word)
    )
    anchor = F.array_max(
        words_with_length.cast("array<struct<length: int, word: string>>")
    )["word"]
    anchor_words = patterns.select(
        F.coalesce(anchor, F.lit("")).alias("word")
    ).distinct()
    anchor_filter = Sieve.of(anchor_words, F.col("word"))
    return lambda text: F.exists(
        F.array_append(_words(text), ""), anchor_filter.may_hold
    )


def _collect_pattern_sides(patterns: DataFrame) -> list[list[list[str]]] | None:
    """Collect the ``_pattern_sides`` of all patterns, or return ``None`` if there are too many."""
    collected = [
        sides
        for (sides,) in patterns.select(_pattern_sides()).take(
            _PATTERNS_SOUGHT_AS_PHRASES + 1
        )
    ]
    return collected if len(collected) <= _PATTERNS_SOUGHT_AS_PHRASES else None


def _matching_indexes(test: Test, pieces: Column) -> Column:
    """Return the indexes of the chunks that satisfy the ``test`` predicate."""
    return F.array_compact(F.transform(pieces, lambda chunk, i: F.when(test(chunk), i)))


def _phrase_match_indexes(
    patterns: Sequence[Sequence[Sequence[str]]], pieces: Column
) -> Column:
    """Return the indexes of the chunks in which a phrase match for any pattern starts.

    A long regex has a fixed overhead per evaluation, so all chunks are searched in one call.
    """
    sanitized = F.transform(
        pieces, lambda chunk: F.replace(chunk, F.lit(_PIECE_MARK), F.lit(" "))
    )
    text = F.lower(F.array_join(sanitized, _PIECE_MARK))
    marked = F.regexp_replace(
        text, f"(?={_build_phrase_regex(patterns)})", _PHRASE_MARK
    )
    return _matching_indexes(
        lambda chunk: chunk.contains(_PHRASE_MARK), F.split(marked, _PIECE_MARK)
    )


def _pattern_sides() -> Column:
    """Split ``pattern`` into lowercase word lists: two if its slot is between words, else one."""
    return F.transform(F.split(F.lower("pattern"), " _ ", 2), _words)


def _build_phrase_regex(patterns: Sequence[Sequence[Sequence[str]]]) -> str:
    """Build a regex matching the ``_pattern_sides`` of any pattern around a plain token.

    A long token matches regardless of what follows it, which keeps the search linear without
    introducing false negatives.
    """
    suffixes_by_prefix = defaultdict(list)
    for before, *after in patterns:
        suffixes_by_prefix[tuple(before)].append(" ".join(chain(*after)))

    def to_fragments(words: str) -> list[str]:
        return [_GAP if char == " " else char for char in words]

    def slot_regex(suffixes: Sequence[str]) -> str:
        after = _build_trie_regex([to_fragments(words) for words in suffixes])
        return rf"{_GAP}(?:\S{{{_LONG_SLOT}}}|\S{{0,{_LONG_SLOT}}}{_GAP}{after}{_WORD_EDGE})"

    phrases = [
        [
            *to_fragments(" ".join(before)),
            _WORD_EDGE + (slot_regex(suffixes) if all(suffixes) else ""),
        ]
        for before, suffixes in suffixes_by_prefix.items()
    ]
    return _WORD_EDGE + _build_trie_regex(phrases)


def _build_trie_regex(
    alternatives: Sequence[list[str]], depth: int = _BRANCHING_DEPTH
) -> str:
    """Build an alternation of regex fragment sequences, factoring out common prefixes."""
    if len(alternatives) == 1 or not depth:
        branches = ["".join(fragments) for fragments in alternatives]
    else:
        branches = [
            "".join(prefix)
            + _build_trie_regex([fragments[1:] for fragments in group], depth - 1)
            for prefix, group in groupby(
                sorted(alternatives), lambda fragments: fragments[:1]
            )
        ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


def _extract_mentions(
    docs: DataFrame, token: str, can_start_mention: Test, widths: Sequence[int] = (1,)
) -> DataFrame:
    def build_mentions(tokens: Column) -> Column:
        return _mentions_with_context(
            tokens, lambda span: can_start_mention(span["value"]), widths, F.lit(0)
        )

    return _explode_mentions(docs, let(matches(F.col("text"), token), build_mentions))


def _extract_mentions_in_chunks(
    docs: DataFrame, select_chunks: Callable[[Column], Column], token_filter: Test
) -> DataFrame:
    """Extract the tokens that pass ``token_filter`` from the selected chunks of each text.

    ``select_chunks`` must return chunk indexes in ascending order. Only those chunks and their
    neighbours are tokenized.
    """

    def extract_from_passage(passage: Column) -> Column:
        def can_start_mention(span: Column) -> Column:
            in_range = (span["start"] >= passage["start"]) & (
                span["start"] < passage["end"]
            )
            return in_range & token_filter(span["value"])

        return let(
            matches(passage["text"], _TOKEN),
            lambda tokens: _mentions_with_context(
                tokens, can_start_mention, (1,), passage["offset"]
            ),
        )

    pieces = F.regexp_extract_all("text", F.lit(_PIECE), 0)
    passages = let(
        pieces, lambda pieces: _build_passages(pieces, select_chunks(pieces))
    )
    return _explode_mentions(
        docs, F.flatten(F.transform(passages, extract_from_passage))
    )


def _build_passages(pieces: Column, places: Column) -> Column:
    """Build one passage for each run of consecutive chunk indexes in ``places``.

    A passage's ``text`` is the run plus one chunk of context on each side, and ``offset`` is its
    position in the document. ``start`` and ``end`` delimit the run within that text.
    """

    def concat_chunks(first: Column, last: Column) -> Column:
        return F.array_join(
            F.transform(F.sequence(first, last), lambda i: F.get(pieces, i)), ""
        )

    def build_passage(first: Column, last: Column, position: Column) -> Column:
        start = F.zeroifnull(F.length(F.get(pieces, first - 1)))
        return F.struct(
            concat_chunks(first - 1, last + 1).alias("text"),
            (position - start).alias("offset"),
            start.alias("start"),
            F.length(concat_chunks(first - 1, last)).alias("end"),
        )

    def find_runs(indexes: Column) -> Column:
        def run_boundaries(direction: int) -> Column:
            return F.filter(
                indexes,
                lambda index, i: ~F.get(indexes, i + direction).eqNullSafe(
                    index + direction
                ),
            )

        return F.arrays_zip(run_boundaries(-1), run_boundaries(1)).cast(
            "array<struct<first: int, last: int>>"
        )

    def runs_to_passages(runs: Column) -> Column:
        def offset_delta(run: Column, i: Column) -> Column:
            previous_first = F.coalesce(F.get(runs, i - 1)["first"], F.lit(-1))
            return F.length(concat_chunks(previous_first, run["first"] - 1))

        positions = prefix_scan(F.transform(runs, offset_delta), add)
        return F.zip_with(
            runs,
            positions,
            lambda run, position: build_passage(run["first"], run["last"], position),
        )

    valid_indexes = F.filter(places, lambda i: i.between(0, F.size(pieces) - 1))
    return let(let(valid_indexes, find_runs), runs_to_passages)


def _mentions_with_context(
    tokens: Column, can_start_mention: Test, widths: Sequence[int], offset: Column
) -> Column:
    def concat_tokens(first: Column, last: Column) -> Column:
        values = F.transform(
            F.sequence(first, last), lambda i: F.get(tokens, i)["value"]
        )
        return F.array_join(values, " ")

    def build_mention(first: Column, last: Column) -> Column:
        return F.struct(
            (offset + F.get(tokens, first)["start"]).alias("start"),
            (offset + F.get(tokens, last)["end"]).alias("end"),
            concat_tokens(first, last).alias("token"),
            concat_tokens(first - 3, first - 1).alias("before"),
            concat_tokens(last + 1, last + 2).alias("after"),
        )

    def mentions_starting_at(first: Column) -> Column:
        return F.transform(
            F.lit(list(widths)), lambda width: build_mention(first, first + width - 1)
        )

    start_indexes = F.transform(
        tokens, lambda span, i: F.when(can_start_mention(span), i)
    )
    return F.flatten(
        F.transform(F.filter(start_indexes, F.isnotnull), mentions_starting_at)
    )


def _explode_mentions(docs: DataFrame, mentions: Column) -> DataFrame:
    return (
        docs.select(row_key().alias("row_key"), mentions.alias("found"))
        .select("row_key", F.inline_outer("found"))
        .where(F.isnotnull("end"))
        .select(
            "row_key",
            "start",
            "end",
            _instance_key("token").alias("value"),
            may_hold_identifier(F.col("token")).alias("is_code"),
            identifier_kind(F.col("token")).alias("kind"),
            _context_patterns().alias("patterns"),
        )
    )


def _context_patterns() -> Column:
    """Build a mention's context patterns and its exact-value pattern.

    Context patterns use up to two surrounding words, with and without an assignment sign.
    """

    def build_patterns(words: Column) -> Column:
        last, second_last = (
            F.try_element_at(words["before"], F.lit(i)) for i in (-1, -2)
        )
        first, second = (F.get(words["after"], i) for i in (0, 1))
        previous_token = F.substring_index("before", " ", -1)
        slot = F.lit("_")
        sign = F.when(previous_token.isin(_SIGNS), previous_token)
        phrases = F.array(
            F.array(last, slot),
            F.array(last, sign, slot),
            F.array(second_last, last, slot),
            F.array(second_last, last, sign, slot),
            F.array(last, slot, first),
            F.array(slot, first, second),
        )
        complete_phrases = F.filter(
            phrases, lambda phrase: F.forall(phrase, F.isnotnull)
        )
        return F.transform(complete_phrases, lambda phrase: F.array_join(phrase, " "))

    context_words = F.struct(
        *(_words(F.lower(side)).alias(side) for side in ("before", "after"))
    )
    return F.array_append(
        let(context_words, build_patterns), exact_value_pattern("token")
    )


def _words(text: ColumnOrName) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def _instance_key(token: ColumnOrName) -> Column:
    """Normalize a token to its words, so that 555-0100 and 555 0100 get the same key."""
    return let(_words(token), lambda words: F.coalesce(_join_words(words), token))


def _join_words(words: Column) -> Column:
    return F.when(F.size(words) > 0, F.array_join(words, " "))
