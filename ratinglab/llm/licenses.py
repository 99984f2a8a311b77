"""Licence detection for file trees, using only DataFrame operations.

Candidate legal passages (``license_passages``) are matched against templates by the cosine
similarity of their sparse TF-IDF vectors. A file that declares no licence inherits from the nearest
ancestor directory with a licence file. The scan favours precision over recall: unidentified terms
are reported as unrecognised instead of falling back to a similar or inherited licence.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.columns import ColumnOrName
from ratinglab.llm.expressions import let, text_or_empty
from ratinglab.llm.license_passages import (
    PassageFinder,
    normalise_license_text,
    terms_of,
    extract_words,
)
from ratinglab.llm.license_templates import ALL_RIGHTS_RESERVED, standard_templates
from ratinglab.operators.joins import PrecountedHotKeys, HotKeys, lookup
from ratinglab.sources.scratch import materialize

MIN_SIMILARITY = 0.7
UNRECOGNISED = "NOASSERTION"

# Matches licence file names, such as LICENSE, LICENCE-MIT, COPYING.LESSER or license.txt.
_LICENSE_FILE = (
    r"(?i)^(?:(?:un)?licen[cs]e|copying|copyright)(?:[-_][^.]*(?:\.[0-9]+)*)?"
    r"(?:\.(?:txt|md|rst|lesser|apache|bsd|mit))?$"
)

# Patterns for licence declarations, references to a licence file, and negated declarations.
_DECLARATION = (
    r"licensed\W+under|(?m:^[^\w\n]*+license\W?:)|(?:under\W+the\W+terms\W+of|governed\W+by"
    r"|(?:released|distributed|published|provided|available)\W+under)\W[^;]{0,120}?license"
    r"|released\W+under\W+(?:the\W+)?(?:[al]?gpl|cc|bsd)"
)
_LICENSE_FILE_REFERENCE = (
    r"license\W+(?:that\W+can\W+be\W+)?found\W+in\W+the\W+(?:license|copying)"
)
_NEGATION = r"(?:\bnot|\bnever|\bno\W+longer|n['’]t)\W+(?:\w+\W+){0,2}?under\b.*?(?:[.,;]\s|\n|\z)"
_SPDX_TAG = r"spdx-license-identifier:[ \t]*+([\w .+()-]*[\w+)])"
_SPDX_SUFFIX = r"(?:-only|-or-later|\+)$"
_MAX_BARE_NOTICE_LENGTH = 200


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect the licence that applies to each row of ``files`` (``doc_id``, ``path``, ``text``).

    ``templates`` has ``license`` and ``text`` columns and defaults to the built-in templates. An
    optional ``name`` column holds a regex that the lowercased passage must match. This
    distinguishes licence versions whose texts are too close for cosine similarity to separate.

    The result has one row per input row, including duplicates, with only these columns:

    - ``doc_id`` and ``path``.
    - ``license``: null if none applies. It is ``UNRECOGNISED`` for a licence file (even an empty
      one) that matches no template, and for a file that has an unmatched or negated declaration, or
      whose SPDX tag contradicts all its matches. A bare "All rights reserved" inherits if possible.
    - ``origin``: ``header``, ``license_file``, ``inherited`` or ``none``.
    - ``similarity`` and ``license_path``: the cosine similarity and the declaring file's path.

    Texts are never truncated. If a directory has several licence files, the best match is used,
    with ties broken by licence and then path. A file with a null path inherits nothing, one with
    null or empty text declares nothing, and empty input returns no rows.
    """
    index = _build_template_index(
        standard_templates(files.sparkSession) if templates is None else templates
    )
    finder = PassageFinder.of(index.postings, min_similarity)
    path_parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    is_license_file = (
        F.try_element_at(path_parts, F.lit(-1)).rlike(_LICENSE_FILE).eqNullSafe(True)
    )

    def extract_license_info(text: Column) -> Column:
        has_keyword = text.contains("license") | text.contains("released")
        spdx_tag = F.regexp_replace(
            F.regexp_extract(text, _SPDX_TAG, 1), _SPDX_SUFFIX, ""
        )
        has_terms = is_license_file & (F.length(text) > _MAX_BARE_NOTICE_LENGTH)
        has_declaration = has_terms | (
            has_keyword
            & text.rlike(_DECLARATION)
            & ~text.rlike(_LICENSE_FILE_REFERENCE)
        )
        return F.struct(
            finder.passages(text).alias("passages"),
            F.when(text.contains("spdx-license-identifier:"), spdx_tag).alias("tag"),
            has_declaration.alias("declares"),
        )

    scanned = materialize(
        files.select(
            F.monotonically_increasing_id().alias("file"),
            "doc_id",
            "path",
            _directory_at_depth(path_parts, F.size(path_parts) - 1).alias("directory"),
            is_license_file.alias("is_license_file"),
            let(normalise_license_text(text_or_empty()), extract_license_info).alias(
                "legal"
            ),
        )
    )
    is_all_rights_reserved = F.col("license").eqNullSafe(ALL_RIGHTS_RESERVED)
    declared_license = F.coalesce(
        F.when(~is_all_rights_reserved, F.col("license")),
        F.when(F.col("legal.declares") | F.isnotnull("legal.tag"), UNRECOGNISED),
        "license",
        F.when(F.col("is_license_file"), UNRECOGNISED),
    )
    declared = materialize(
        scanned.join(
            _detect_declared_licenses(scanned, index, finder, min_similarity),
            "file",
            "left",
        )
        .withColumn(
            "similarity", F.when(declared_license != UNRECOGNISED, F.col("similarity"))
        )
        .withColumn("license", declared_license)
        .drop("legal")
    )
    directory_counts = materialize(
        declared.groupBy("directory").agg(F.count("*").alias("n"))
    )
    directory_licenses = materialize(
        _nearest_license_files(directory_counts, declared.where("is_license_file"))
    )
    resolved = lookup(
        declared,
        directory_licenses,
        "directory",
        hot_keys=PrecountedHotKeys(directory_counts, "n"),
    )

    is_overridden = (
        is_all_rights_reserved & F.isnotnull("above") & ~F.col("is_license_file")
    )
    use_declared = F.isnotnull("license") & ~is_overridden
    origin = (
        F.when(F.col("is_license_file"), "license_file")
        .when(use_declared, "header")
        .when(F.isnotnull("above"), "inherited")
        .otherwise("none")
    )
    source = F.when(use_declared, F.struct("license", "similarity", "path")).otherwise(
        F.col("above")
    )
    return resolved.select(
        "doc_id",
        "path",
        source["license"].alias("license"),
        origin.alias("origin"),
        source["similarity"].alias("similarity"),
        source["path"].alias("license_path"),
    )


def match_templates(passages: DataFrame, templates: DataFrame) -> DataFrame:
    """Find the most similar template for each passage (``key``, ``text``).

    Returns ``key``, ``license``, ``similarity`` and ``overlap`` (the unnormalised dot product).
    Passages that share no term with any template are dropped. Terms are unigrams and bigrams,
    weighted by 1 + ln(count) times their IDF over the licences, so a file's result does not depend
    on other input files. Out-of-vocabulary terms, such as a copyright holder's name, get the same
    minimum IDF as terms that occur in every licence.
    """
    similarities = _cosine_similarities(passages, _build_template_index(templates), 0)
    return _first_per_group(
        similarities, ["key"], _best_match_order(), "license", "similarity", "overlap"
    )


class _TemplateIndex(NamedTuple):
    """Inverted index over the licence templates.

    ``wordings`` holds the ``license`` and ``name`` of each ``template``. ``postings`` holds the
    ``idf`` and posting list (``uses``) of each ``term``.
    """

    wordings: DataFrame
    postings: DataFrame


def _cosine_similarities(
    passages: DataFrame, index: _TemplateIndex, min_similarity: float
) -> DataFrame:
    terms = lookup(
        materialize(_term_frequencies(passages, "key")), index.postings, "term"
    )
    matches = (
        terms.select("key", _tfidf_weight().alias("own_weight"), F.inline("uses"))
        .groupBy("key", "template", "length")
        .agg(F.sum(F.col("own_weight") * F.col("weight")).alias("overlap"))
        .join(terms.groupBy("key").agg(_l2_norm().alias("own_length")), "key")
        .withColumn("similarity", F.expr("round(overlap / length / own_length, 9)"))
        .withColumn("overlap", F.round("overlap", 6))
        .where(F.col("similarity") >= min_similarity)
    )
    return lookup(matches, index.wordings, "template")


def _best_match_order() -> list[ColumnOrName]:
    return [-F.col("similarity"), "license", -F.col("overlap")]


def _build_template_index(templates: DataFrame) -> _TemplateIndex:
    name_pattern = F.col("name") if "name" in templates.columns else F.lit("")
    distinct_templates = materialize(
        templates.select(
            "license", "text", F.coalesce(name_pattern, F.lit("")).alias("name")
        )
        .dropna()
        .distinct()
        .withColumn("template", F.xxhash64("license", "text", "name"))
    )
    n_licenses = distinct_templates.select("license").distinct().count()
    term_freqs = _term_frequencies(distinct_templates, "template", "license")
    idf = 1 + F.log((1 + n_licenses) / (1 + F.count_distinct("license")))
    weighted = term_freqs.join(term_freqs.groupBy("term").agg(idf.alias("idf")), "term")
    posting = F.struct("template", "length", _tfidf_weight().alias("weight"))
    postings = materialize(
        weighted.join(
            weighted.groupBy("template").agg(_l2_norm().alias("length")), "template"
        )
        .groupBy("term", "idf")
        .agg(F.collect_list(posting).alias("uses"))
    )
    return _TemplateIndex(distinct_templates.drop("text"), postings)


def _tfidf_weight() -> Column:
    return F.col("tf") * F.coalesce("idf", F.lit(1.0))


def _l2_norm() -> Column:
    return F.sqrt(F.sum(_tfidf_weight() ** 2))


def _detect_declared_licenses(
    scanned: DataFrame,
    index: _TemplateIndex,
    finder: PassageFinder,
    min_similarity: float,
) -> DataFrame:
    """Return ``license`` and ``similarity`` for each ``file`` with a window matching a template.

    Passages and windows are deduplicated, so each is split or scored only once. The window with the
    highest overlap is selected, but any licence takes precedence over "All rights reserved".
    """
    digest = F.unhex(F.md5("text"))
    file_passages = scanned.select(
        "file", "legal.tag", F.explode("legal.passages").alias("text")
    )
    file_passages = file_passages.withColumn("passage", digest)
    passages = materialize(file_passages.select("passage", "text").distinct())
    windows = passages.withColumn(
        "text", F.explode_outer(finder.windows(F.col("text")))
    )
    windows = materialize(windows.withColumn("key", digest)).dropna()

    candidates = materialize(
        _cosine_similarities(
            windows.select("key", "text").distinct(), index, min_similarity
        )
    )
    without_negations = passages.withColumn(
        "text", F.regexp_replace("text", _NEGATION, " ")
    )
    name_matches = (
        lookup(
            windows.drop("text"), candidates, "key", "inner", hot_keys=HotKeys(windows)
        )
        .join(without_negations, "passage")
        .where(F.rlike("text", "name"))
    )
    columns = "license", "similarity", "overlap"
    best_per_window = _first_per_group(
        name_matches, ["passage", "key"], _best_match_order(), *columns
    )
    order_by = (
        F.col("license") == ALL_RIGHTS_RESERVED,
        -F.col("overlap"),
        *_best_match_order(),
    )
    best_per_license = materialize(
        _first_per_group(
            best_per_window, ["passage", "license"], order_by, *columns[1:]
        )
    )
    file_matches = lookup(
        file_passages.drop("text"),
        best_per_license,
        "passage",
        "inner",
        hot_keys=HotKeys(file_passages),
    )
    valid_matches = file_matches.where("tag IS NULL OR tag = lower(license)")
    return _first_per_group(valid_matches, ["file"], order_by, "license", "similarity")


def _nearest_license_files(
    directories: DataFrame, license_files: DataFrame
) -> DataFrame:
    """Find the nearest licence file in each ``directory`` or its ancestors, as column ``above``.

    Directories without one are dropped.
    """
    candidates = license_files.withColumn(
        "above", F.struct("license", "similarity", "path")
    )
    order_by = -F.coalesce("similarity", F.lit(0.0)), "license", "path"
    best_per_directory = _first_per_group(candidates, ["directory"], order_by, "above")
    ancestor_licenses = materialize(best_per_directory.toDF("ancestor", "above"))

    path_parts = F.array_remove(F.split("directory", "/"), "")
    ancestor_paths = F.transform(
        F.sequence(F.lit(0), F.size(path_parts)),
        lambda n: _directory_at_depth(path_parts, n),
    )
    ancestors = directories.dropna().select(
        "directory", F.posexplode(ancestor_paths).alias("depth", "ancestor")
    )
    matches = lookup(
        ancestors, ancestor_licenses, "ancestor", "inner", hot_keys=HotKeys(ancestors)
    )
    return _first_per_group(matches, ["directory"], [-F.col("depth")], "above")


def _directory_at_depth(path_parts: Column, depth: Column) -> Column:
    return F.array_join(F.slice(path_parts, 1, F.greatest(depth, F.lit(0))), "/")


def _term_frequencies(df: DataFrame, *keys: str) -> DataFrame:
    terms = F.explode(
        let(extract_words(normalise_license_text(F.col("text"))), terms_of)
    ).alias("term")
    grouped = df.select(*keys, terms).groupBy(*keys, "term")
    return grouped.agg((1 + F.log(F.count("*"))).alias("tf"))


def _first_per_group(
    df: DataFrame, keys: list[str], order_by: Sequence[ColumnOrName], *columns: str
) -> DataFrame:
    """Return ``keys`` and ``columns`` from the first row of each group, ordered by ``order_by``.

    Using ``min_by`` allows partial aggregation before the shuffle.
    """
    first_row = F.min_by(F.struct(*columns), F.struct(*order_by)).alias("first")
    return df.groupBy(*keys).agg(first_row).select(*keys, "first.*")
