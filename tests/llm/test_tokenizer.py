"""Chunked encoding matches tiktoken on the full text, and decoding restores the original bytes."""

import base64
import os
from pathlib import Path

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ratinglab.llm.tokenizer import RANK_FILE, SPLIT_PATTERN, ByteLevelBpe, safe_chunks
from ratinglab.sources.tables import create_small_table
from tests.llm.support import (
    assert_columns_preserved,
    create_docs_df,
    edge_case_rows,
    with_conflicting_columns,
)


def reference_encoding(name: str = RANK_FILE) -> tiktoken.Encoding:
    lines = map(
        bytes.split, Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@given(
    st.text("asl'1 \n\t\u00a0\u3000\x1c.!é\u0301語。😀", max_size=60), st.integers(1, 6)
)
@settings(max_examples=500, deadline=None)
def test_chunking_preserves_pretokenization(text, size):
    chunks = safe_chunks(text, size)
    pieces = [
        piece for chunk in chunks for piece in regex.findall(SPLIT_PATTERN, chunk)
    ]
    assert pieces == regex.findall(SPLIT_PATTERN, text)


@pytest.mark.parametrize(
    ("name", "size"), [(RANK_FILE, 7), ("byte_bpe_multi_50k.tiktoken", 2**14)]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name, size):
    rows = [*edge_case_rows(), (1, "It's  <|endoftext|>\n\n 12,5 they'll   " * 2000)]
    tokenizer = ByteLevelBpe(spark, str(Path(os.environ["TOKENIZER_DIR"], name)), size)
    docs = with_conflicting_columns(create_docs_df(spark, rows), "token_ids", "decoded")
    result = tokenizer.decode(tokenizer.encode(docs))
    reference = reference_encoding(name)
    assert_columns_preserved(result)
    assert result.count() == len(rows)
    assert (
        tokenizer.round_trip(docs).select(*result.columns).collect() == result.collect()
    )
    for row in result.collect():
        assert row.token_ids == reference.encode_ordinary(row.text or "")
        assert (row.n_tokens, row.decoded) == (
            len(row.token_ids),
            (row.text or "").encode(),
        )


def test_encodes_long_runs_without_a_split_boundary(spark):
    tokenizer = ByteLevelBpe(spark)
    docs = create_docs_df(
        spark, [(1, "ab" * 200_000 + "'s é"), (2, " " * 1_200_000 + "x")]
    )
    letters_row, spaces_row = sorted(tokenizer.decode(tokenizer.encode(docs)).collect())
    assert letters_row.token_ids == reference_encoding().encode_ordinary(
        letters_row.text
    )
    assert spaces_row.decoded == spaces_row.text.encode()
    assert spaces_row.token_ids[-2:] == reference_encoding().encode_ordinary("  x")


def test_text_length_does_not_affect_splitting(spark):
    whitespace = " \n\u00a0" * 30_000
    texts = [
        "é." * 140_000 + "\u0558's",
        f"a{whitespace}b",
        f"a{whitespace} 's{whitespace}",
        f"{whitespace}\x1c",
    ]
    encoded = sorted(
        ByteLevelBpe(spark).encode(create_docs_df(spark, enumerate(texts))).collect()
    )
    assert [
        row.token_ids for row in encoded
    ] == reference_encoding().encode_ordinary_batch(texts)


def test_decode_returns_raw_bytes_or_null(spark):
    partial_char_ids = reference_encoding().encode_ordinary("😀")[:1]
    token_id_lists = [partial_char_ids, [], None, [5, None], [10**8], [-1]]
    tokens_df = create_small_table(
        spark, enumerate(token_id_lists), "id int, token_ids array<int>"
    )
    decoded = [
        row.decoded
        for row in ByteLevelBpe(spark).decode(tokens_df).orderBy("id").collect()
    ]
    assert decoded == [b"\xf0\x9f\x98", b"", None, None, None, None]


def test_empty_input_returns_no_tokens(spark):
    tokenizer = ByteLevelBpe(spark)
    assert tokenizer.decode(tokenizer.encode(create_docs_df(spark, []))).collect() == []
