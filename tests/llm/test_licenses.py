"""Tests for licence detection by template matching and inheritance from parent directories.

All files and copyright holders in these tests are fictional.
"""

import math
import re
import textwrap
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pytest

from ratinglab.llm.license_templates import (
    LICENSE_TEXTS,
    read_templates,
    standard_templates,
    standard_template_texts,
)
from ratinglab.llm.licenses import UNRECOGNISED, match_templates, scan_licenses
from ratinglab.sources.tables import create_small_table
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import to_multiset

SAMPLE_CODE = "\n".join(f"value_{i} = {i}" for i in range(3000))


def create_files_df(spark, rows):
    rows_with_ids = [(i % 5 or None, *row) for i, row in enumerate(rows)]
    return create_small_table(
        spark, rows_with_ids, "doc_id bigint, path string, text string"
    )


def count_terms(text):
    words = re.findall(r"[a-z]+|[0-9]+(?:\.[0-9]+)?", text.lower())
    return Counter([*words, *pairwise(words)])


def test_similarities_match_reference_tf_idf_cosine(spark):
    templates = [(name, count_terms(text)) for name, text in standard_template_texts()]
    n_licenses = len({name for name, _ in templates})

    def vectorise(counts):
        def idf(term):
            licenses = {name for name, terms in templates if term in terms}
            return (
                1 + math.log((1 + n_licenses) / (1 + len(licenses))) if licenses else 1
            )

        weights = {term: (1 + math.log(n)) * idf(term) for term, n in counts.items()}
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    vectors = [(name, vectorise(counts)) for name, counts in templates]
    texts = [
        LICENSE_TEXTS["MIT"][:400],
        "Code of Ann Example under the GPLv3",
        LICENSE_TEXTS["ISC"] * 2 + "x y",
    ]
    passages = create_small_table(spark, enumerate(texts), "key int, text string")
    actual = (
        match_templates(passages, standard_templates(spark)).orderBy("key").collect()
    )
    for row, text in zip(actual, texts, strict=True):
        query = vectorise(count_terms(text))
        best = max(
            (sum(query[t] * vector.get(t, 0) for t in query), name)
            for name, vector in vectors
        )
        assert (row.similarity, row.license) == (pytest.approx(best[0]), best[1])


def test_detects_every_template_in_a_mid_file_comment(spark):
    def build_source_file(license_text):
        lines = [
            "Copyright Ann Example.",
            "All rights reserved.",
            *textwrap.wrap(license_text, 110),
        ]
        return "\n".join([SAMPLE_CODE, *(f"# {line}" for line in lines), "print()"])

    rows = [
        (f"{name}/main.py", build_source_file(text))
        for name, text in standard_template_texts()
    ]
    actual = scan_licenses(create_files_df(spark, rows).repartition(8)).collect()
    assert len(actual) == len(rows)
    assert [row for row in actual if row.license != row.path.partition("/")[0]] == []


def test_files_inherit_from_the_nearest_license_file(spark, join_strategy):
    expected = [
        (
            "a/LICENSE",
            f"Copyright 2031 Ann Example\n\n{LICENSE_TEXTS['MIT']}",
            "MIT",
            "license_file",
        ),
        ("a/src/deep/x.py", SAMPLE_CODE, "MIT", "inherited"),
        ("a/src/deep/x.py", SAMPLE_CODE, "MIT", "inherited"),
        ("/a//./license.py", "the licence plate", "MIT", "inherited"),
        ("a/src/own.c", "// SPDX-License-Identifier: GPL-2.0", "GPL-2.0", "header"),
        (
            "a/lib/COPYING.txt",
            LICENSE_TEXTS["BSD-3-Clause"],
            "BSD-3-Clause",
            "license_file",
        ),
        ("a/lib/LICENCE-ISC", LICENSE_TEXTS["ISC"], "ISC", "license_file"),
        ("a/lib/sub/y.c", None, "BSD-3-Clause", "inherited"),
        ("a/library/z.c", "", "MIT", "inherited"),
        ("a/closed/LICENSE.md", "Ask us first.", UNRECOGNISED, "license_file"),
        ("a/closed/w.c", "w", UNRECOGNISED, "inherited"),
        ("ab/v.c", "v", None, "none"),
        (None, "Released under the MIT licence", "MIT", "header"),
        *(
            (path, text, None, "none")
            for path in (None, "", "top.txt")
            for text in EDGE_CASE_TEXTS
        ),
    ]
    files = create_files_df(spark, [row[:2] for row in expected])
    result = scan_licenses(with_conflicting_columns(files, "license", "origin"))
    assert to_multiset(result.select("path", "license", "origin")) == to_multiset(
        (p, *r) for p, _, *r in expected
    )
    assert (
        result.where("path = 'a/lib/sub/y.c'").first().license_path
        == "a/lib/COPYING.txt"
    )


def test_classifies_headers_strictly_and_inherits_only_without_a_declared_license(
    spark,
):
    minified = "var a=function(b){return b+1};" * 3000
    inherited = "BSD-3-Clause"
    expected = {
        "Licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
        "International License.": "CC-BY-NC-SA-4.0",
        f"{minified}/*! Released under the MIT License */{minified}": "MIT",
        f"{minified}/*{' '.join(LICENSE_TEXTS['MIT'].split())}*/{minified}": "MIT",
        '{"name": "x", "license": "ISC"}': "ISC",
        "/* SPDX-License-Identifier: GPL-2.0-or-later */": "GPL-2.0",
        "Licensed under CC BY-NC 2.5.": UNRECOGNISED,
        "Licensed under the Apache License, Version 3.0.": UNRECOGNISED,
        "Licensed under the MIT Harmless Use License.": UNRECOGNISED,
        LICENSE_TEXTS["GPL-3.0"].replace("version 3", "version 4"): UNRECOGNISED,
        "This file is NOT licensed under the MIT License.": UNRECOGNISED,
        "SPDX-License-Identifier: BUSL-1.1": UNRECOGNISED,
        "SPDX-License-Identifier: Proprietary": UNRECOGNISED,
        "SPDX-License-Identifier: MIT AND Proprietary": UNRECOGNISED,
        "Copyright Ann Example. All rights reserved.": inherited,
        "All rights reserved.\n\nThis source code is licensed under the BSD-style license found in "
        "the\n# LICENSE file in the root directory of this source tree.": inherited,
        "We compared the MIT License with the GPLv3.": inherited,
    }
    rows = [(f"{i}.js", text) for i, text in enumerate(expected)]
    result = scan_licenses(
        create_files_df(spark, [*rows, ("LICENSE", LICENSE_TEXTS[inherited])])
    )
    licenses = dict(result.select("path", "license").collect())
    assert [licenses[path] for path, _ in rows] == list(expected.values())


def test_classifies_full_system_license_files(spark):
    license_dir = Path("/usr/share/common-licenses")
    names = "Apache-2.0 CC0-1.0 GFDL-1.2 GFDL-1.3 LGPL-2.1 MPL-1.1 MPL-2.0".split()
    expected = {name: name for name in names} | {
        "BSD": "BSD-3-Clause",
        "Artistic": UNRECOGNISED,
    }
    expected |= {
        name: f"{name}.0" for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
    }
    if not all((license_dir / name).exists() for name in expected):
        pytest.skip("this system keeps no licence texts")
    rows = [(f"{name}/COPYING", (license_dir / name).read_text()) for name in expected]
    actual = scan_licenses(create_files_df(spark, rows)).collect()
    assert {row.path.partition("/")[0]: row.license for row in actual} == expected


def test_detects_custom_templates_in_headers_without_license_keywords(spark):
    license_texts = {
        "Tea": "Use it, but buy us a tea.",
        "Frei": "Nimm es einfach",
        "One": "Beerware",
    }
    templates = create_small_table(
        spark, license_texts.items(), "license string, text string"
    )
    files = create_files_df(
        spark,
        [
            (name, f"{SAMPLE_CODE} # {text} x = 1")
            for name, text in license_texts.items()
        ],
    )
    result = scan_licenses(files, templates).select("path", "license", "origin")
    assert to_multiset(result) == to_multiset(
        (name, name, "header") for name in license_texts
    )


def test_reads_templates_from_directory(spark, tmp_path):
    (tmp_path / "Tea-1.0.txt").write_text("Use it,\nbut buy us a tea.")
    (tmp_path / "index.json").write_text("{}")
    actual = read_templates(spark, str(tmp_path)).collect()
    assert actual == [("Tea-1.0", "Use it,\nbut buy us a tea.")]


def test_handles_custom_root_license_and_empty_input(spark):
    def create_templates_df(rows):
        return create_small_table(spark, rows, "license string, text string")

    files = create_files_df(
        spark, [("LICENSE", "Use it, but buy us a tea."), ("d/e/f.txt", "f")]
    )
    templates = create_templates_df(
        [("Tea", "use it but buy us a tea"), (None, "x"), ("Blank", None)]
    )
    assert [row.license for row in scan_licenses(files, templates).collect()] == [
        "Tea"
    ] * 2
    assert {
        row.license for row in scan_licenses(files, create_templates_df([])).collect()
    } == {UNRECOGNISED}
    assert scan_licenses(create_files_df(spark, [])).collect() == []
