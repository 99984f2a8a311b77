"""Tests that distributed Merkle trees and proofs match a reference and detect dataset changes."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from ratinglab.llm.manifest import Manifest
from ratinglab.llm.merkle import TreeShape, compute_root_from_proof
from ratinglab.session import session_settings
from ratinglab.sources.tables import create_small_table
from tests.llm.support import edge_case_rows, with_conflicting_columns
from tests.support import NO_BROADCAST_CONF, to_multiset, largest_partition_share

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(nodes, fan_out):
    """Return the root and each leaf's proof path, as (left, right) siblings per level."""
    paths, indices = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, index in zip(paths, indices):
            start = index - index % fan_out
            path.append((nodes[start:index], nodes[index + 1 : start + fan_out]))
        nodes = [sha256(*nodes[i : i + fan_out]) for i in range(0, len(nodes), fan_out)]
        indices = [index // fan_out for index in indices]
    return nodes[0], paths


def reference_manifest(rows, fan_out=16):
    """Yield each row with its source's subroot, the overall root and its full proof path."""

    def sort_key(row):
        doc_id, source = row[:2]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id or 0,
        )

    sorted_rows = sorted(sorted(rows, key=plain_leaf), key=sort_key)
    source_groups = [
        list(group) for _, group in groupby(sorted_rows, lambda row: row[1])
    ]
    trees = [
        reference_merkle_tree([plain_leaf(row) for row in group], fan_out)
        for group in source_groups
    ]
    root, upper_paths = reference_merkle_tree(
        [subroot for subroot, _ in trees], fan_out
    )
    for group, (subroot, paths), upper_path in zip(source_groups, trees, upper_paths):
        yield from (
            (row, subroot, root, path + upper_path) for row, path in zip(group, paths)
        )


def generate_rows(sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [
        (2**62 - 3 * i, source, "en", i, f"Text {i}")
        for i, source in enumerate(sources)
    ]


@pytest.mark.parametrize(
    ("shape", "sizes"),
    [
        (
            TreeShape(),
            {"a": 4097, "B": 256, "": 257, "😀": 16, "￮": 17, "é": 1, None: 2},
        ),
        (TreeShape(3, 1), {f"s{size}": size for size in range(1, 12)}),
    ],
)
def test_proofs_match_reference(spark, shape, sizes):
    rows = generate_rows(sizes) + [
        (doc_id, None, None, None, text) for doc_id, text in edge_case_rows()
    ]
    docs = with_conflicting_columns(
        create_small_table(spark, rows, SCHEMA), "leaf", "position", "first"
    )
    proofs = Manifest.build(docs, shape=shape).proofs().collect()
    assert to_multiset((*row[:5], *row.siblings) for row in proofs) == to_multiset(
        (
            *row[:2],
            plain_leaf(row),
            subroot,
            root,
            *("".join(left + right) for left, right in path),
        )
        for row, subroot, root, path in reference_manifest(rows, shape.fan_out)
    )
    assert all(
        compute_root_from_proof(row.leaf, row.siblings, row.places) == row.root
        for row in proofs
    )


def test_saved_manifest_detects_changed_missing_and_added_rows(spark, tmp_path):
    long_text = "word " * 500_000
    rows = [
        (i, f"s{i % 2}", "en", 1, text)
        for i, text in enumerate(["a", None, "c", long_text])
    ]
    changed = [(*rows[1][:4], ""), (*rows[3][:4], f"{long_text}!")]
    modified_df = create_small_table(
        spark, [rows[0], rows[0], *changed, (9, "s0", "en", 1, "new")], SCHEMA
    )
    Manifest.build(create_small_table(spark, rows, SCHEMA)).save(str(tmp_path))
    manifest = Manifest.load(spark, str(tmp_path))

    changes = dict(
        manifest.differences(modified_df).select("doc_id", "change").collect()
    )
    assert changes == {1: "changed", 2: "missing", 3: "changed", 9: "added"}
    unchanged, edited, missing, _ = results = sorted(
        manifest.verify(modified_df).collect()
    )
    assert [row.verified for row in results] == [True, False, False, False]
    assert (unchanged.folded_root, missing.folded_root) == (manifest.root, None)
    assert edited.folded_root == compute_root_from_proof(
        plain_leaf(changed[0]), edited.siblings, edited.places
    )


def test_large_source_with_duplicates_does_not_skew_partitions(spark):
    docs = spark.range(0, 30_000, 1, 16).select(
        F.expr("if(id % 3 = 0, 0, id) AS doc_id"), F.expr("string(id > 10) AS source")
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(spark, NO_BROADCAST_CONF | no_coalesce_conf):
        verified = Manifest.build(docs, docs.columns).verify(docs).where("verified")
        assert verified.count() == 30_000 and largest_partition_share(verified) < 0.25


def test_single_leaf_is_root_and_empty_input_has_no_root(spark):
    (row,) = generate_rows({"only": 1})
    (proof,) = (
        Manifest.build(create_small_table(spark, [row], SCHEMA)).proofs().collect()
    )
    assert (proof.subroot, proof.root, proof.siblings) == (
        plain_leaf(row),
        plain_leaf(row),
        [],
    )
    empty_df = create_small_table(spark, [], SCHEMA)
    manifest = Manifest.build(empty_df)
    assert manifest.root is None and manifest.verify(empty_df).collect() == []
