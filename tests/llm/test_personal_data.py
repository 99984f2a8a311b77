"""PII detection matches reference regexes, and bootstrapping finds identifiers with no known format.

All addresses, numbers and passwords in this file are synthetic test data.
"""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ratinglab.llm.identifiers import formal_spans
from ratinglab.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from ratinglab.sources.tables import create_small_table
from tests.llm.support import (
    assert_columns_preserved,
    create_docs_df,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_terms = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    ]
    return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_likely_personal_data(docs, bootstrap=BootstrapConfig()):
    return {
        row.text[span.start : span.end]: span.kind.removeprefix("likely_")
        for row in find_personal_data(docs, bootstrap).collect()
        for span in row.spans
        if span.kind.startswith("likely_")
    }


def test_identifier_spans_match_reference_patterns(spark):
    rng = random.Random(8)
    parts = [
        *"ab_.@+-( )\n0125é😀",
        "a@b.c",
        "255.",
        "256.",
        "0001.2.3.4",
        "+1 (555) 010-9999",
    ]
    parts += [
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "000000000000",
        "99999999999.1.1.1",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(1500)]
    docs = create_docs_df(spark, [*enumerate(texts), *edge_case_rows()])
    rows = docs.select("text", formal_spans(F.col("text"))).collect()
    assert [spans for _, spans in rows] == [reference_spans(text) for text, _ in rows]
    assert {span.kind for _, spans in rows for span in spans} == set(REFERENCE_PATTERNS)


def test_long_runs_and_many_spans_do_not_overflow_stack_or_hang(spark):
    texts = [
        "1 " * 100_000,
        "a" * 300_000 + " @",
        "x@" + "b." * 100_000,
        "é a@b.org " * 20_000,
    ]
    redacted = redact_personal_data(
        create_docs_df(spark, enumerate(texts)), BootstrapConfig(rounds=1)
    )
    assert [row.text for row in sorted(redacted.collect())] == [
        *texts[:2],
        "[EMAIL].",
        "é [EMAIL] " * 20_000,
    ]


def test_bootstrapping_expands_patterns_and_instances_each_round(spark, join_strategy):
    local_numbers = [f"555 010 {digit}{digit}{digit}" for digit in range(10)]
    texts = [f"please ring +44 20 7946 00{i:02}" for i in range(90)]
    texts += [f"please ring {number}" for number in local_numbers]
    texts += [f"hotline: {number}" for number in [*local_numbers, "0800 777 777"]]
    texts += ["order +44 20 7946 0000"] * 500 + [
        "order 123456789",
        "in 2024-01-31 it rained",
    ]
    docs = create_docs_df(spark, enumerate(texts))
    first_round = dict.fromkeys(local_numbers, "phone")
    assert (
        find_likely_personal_data(docs, BootstrapConfig(rounds=1, min_confidence=0.6))
        == first_round
    )
    assert find_likely_personal_data(
        docs, BootstrapConfig(min_confidence=0.6)
    ) == first_round | {"0800 777 777": "phone"}


def test_seed_values_and_patterns_define_new_kinds(spark):
    badges = [f"EMP-{i}X77" for i in range(10)]
    texts = [f"badge {badge} was scanned" for badge in badges] + [
        "set Password=hunter2222 now"
    ]
    seeds = [(badge, "staff") for badge in badges[:9]] + [
        (None, "staff"),
        ("EMP-9X77", None),
    ]
    bootstrap = BootstrapConfig(
        create_small_table(spark, seeds, "value string, kind string"), rounds=1
    )
    expected = dict.fromkeys(badges, "staff") | {"hunter2222": "credential"}
    assert (
        find_likely_personal_data(create_docs_df(spark, enumerate(texts)), bootstrap)
        == expected
    )


def test_trusted_patterns_redact_whole_tokens_and_seeds_match_in_any_format(spark):
    secrets = (
        "ab123 x correcthorse S3c!ret#99 Tr0ub4dor&3xyz c2Vj/cmV0+a=Q== $#!".split()
    )
    annotated = [f"password = «{secret}» then" for secret in secrets] + [
        '{"user":"bob","api_key":"«abc/def»","n":1}',
        "https://example.org/?a=1&db_password=«sesame»&b=2",
        f"Secret{' ' * 300}=\n«0pen».",
        "SSN: «123-45-6789». Reset the password if you forget it; the secret: nobody knows.",
        "Ask «AB123» (not AB1234), see /home/«annexample»/notes or «Ann  Example»'s desk.",
        "请联系«张三丰»先生",
    ]
    seeds = [
        (value, "person") for value in ("AB123", "annexample", "Ann Example", "张三丰")
    ]
    bootstrap = BootstrapConfig(
        create_small_table(spark, seeds, "value string, kind string"), rounds=1
    )
    docs = create_docs_df(
        spark, enumerate(re.sub("[«»]", "", text) for text in annotated)
    )
    redacted = [
        row.text for row in sorted(redact_personal_data(docs, bootstrap).collect())
    ]
    actual = [re.sub(r"\[LIKELY_\w+]", "«»", text) for text in redacted]
    assert actual == [re.sub("«.*?»", "«»", text) for text in annotated]


def test_detects_alphabetic_tokens_with_many_seed_patterns(spark):
    keywords = [
        f"cue{first}{second}" for first in "abcdefghijkl" for second in "abcdefghijkl"
    ]
    bootstrap = BootstrapConfig(
        seed_patterns={"name": tuple(f"{keyword} _" for keyword in keywords)}, rounds=0
    )
    docs = create_docs_df(
        spark, enumerate([f"{keywords[-1].upper()} Ann left", "cuezz Bob left", None])
    )
    assert find_likely_personal_data(docs, bootstrap) == {"Ann": "name"}


def test_pattern_scores_match_brute_force_over_all_tokens(spark):
    rng = random.Random(9)
    fillers_by_keyword = {
        "mail": [f"n{i}@example.org" for i in range(30)] + ["k1", "k2", "nobody"],
        "ping": [f"10.0.0.{i}" for i in range(20)] + ["k3", *"abcdefghijklm"],
        "see": ["10.0.0.1", "k1", "k4", "below"],
    }
    texts = [
        [rng.choice(["do", "now"]), keyword, filler, *rng.choices(["it", "so"], k=2)]
        for keyword, fillers in fillers_by_keyword.items()
        for filler in fillers * 2
    ]
    instances = defaultdict(set)
    for tokens in texts:
        for i, token in enumerate(tokens):
            contexts = " ".join(tokens[:i]), " ".join(tokens[i + 1 :])
            before, after = (re.findall(r"\w+", context) for context in contexts)
            for left, right in [(1, 0), (2, 0), (1, 1), (0, 2)]:
                if len(before) >= left and len(after) >= right:
                    pattern = " ".join(
                        [*before[len(before) - left :], "_", *after[:right]]
                    )
                    for codes_only in {False, not token.isalpha()}:
                        instances[pattern, codes_only].add(token)

    def score_token(token, trusted):
        if spans := reference_spans(token):
            return 1.0, spans[0][0]
        candidates = [best for key, best in trusted.items() if token in instances[key]]
        confidence, kind = max(candidates, default=(0.0, ""))
        return 0.95 * confidence * (not token.isalpha()), kind

    trusted = {}
    for _ in range(2):
        pattern_scores = {}
        for key, tokens in instances.items():
            votes = [score_token(token, trusted) for token in tokens]
            supports = (
                (sum(v for v, vote_kind in votes if vote_kind == kind), kind)
                for _, kind in votes
            )
            pattern_scores[key] = max(
                (support / (len(tokens) + 2), kind) for support, kind in supports
            )
        trusted = {key: best for key, best in pattern_scores.items() if best[0] >= 0.71}

    docs = create_docs_df(spark, enumerate(map(" ".join, texts)))
    patterns_df, _ = BootstrapConfig(
        None, {}, rounds=2, min_confidence=0.71
    ).learn_patterns(docs)
    assert {
        row[:2]: (pytest.approx(row[2]), row[3]) for row in patterns_df.collect()
    } == trusted
    assert {("mail _", False), ("ping _", True)} <= set(trusted)
    assert ("ping _", False) not in trusted


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    pii_row = (
        1,
        "\ufeff😀 mail ann@example.org,\ufeff +4111 1111 1111 116 or 10.0.0.1",
    )
    docs = create_docs_df(spark, [*edge_case_rows(), pii_row, pii_row]).withColumn(
        "n_chars", F.length("text")
    )
    docs = with_conflicting_columns(docs, "spans", "formal_spans")
    redacted = redact_personal_data(docs)
    assert redacted.dtypes == docs.dtypes
    assert_columns_preserved(redacted)
    expected = [
        *edge_case_rows(),
        *[(1, "\ufeff😀 mail [EMAIL],\ufeff [PHONE] or [IP]")] * 2,
    ]
    assert to_multiset(redacted.select("doc_id", "text")) == to_multiset(expected)
    assert redacted.where("NOT n_chars <=> length(text) OR spans != 'spans'").isEmpty()


def test_empty_input_returns_no_spans(spark):
    assert find_personal_data(create_docs_df(spark, [])).collect() == []
