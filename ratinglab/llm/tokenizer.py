"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.llm.batches import limit_batch_bytes, list_array, map_texts
from ratinglab.llm.expressions import with_struct_fields

RANK_FILE = "byte_bpe_50k.tiktoken"
CHUNK_CHARS = 2**14

# Pre-tokenization pattern. BPE merges never cross the pre-tokens that it produces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions that are pre-token boundaries in any context: before whitespace, and between a letter
# or digit and punctuation. The second case also covers scripts written without spaces.
_SAFE_BOUNDARY = re.compile(
    r"(?<=\S)(?=[ \t\r\n])|(?<=[0-9A-Za-zぁ-ゖ一-龥])(?=[!-/:-@、。，])"
)

# tiktoken's regex engine overflows its stack on about a million consecutive whitespace characters.
# Such a run is a single pre-token, excluding its last character if more text follows.
# _SPACE matches the Unicode White_Space property.
_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_LONG_WHITESPACE_RUN = re.compile(rf"((?<!{_SPACE}){_SPACE}{{65536,}}(?={_SPACE}|\Z))")


class ByteLevelBpe:
    """A DataFrame tokenizer whose token ids match tiktoken exactly, without special tokens.

    ``rank_file`` has one line per token with its base64-encoded bytes and rank, and defaults to
    ``RANK_FILE`` in the ``TOKENIZER_DIR`` directory. It is read once and broadcast, so executors
    need no local copy. Texts are encoded in chunks of about ``chunk_chars`` characters.
    """

    def __init__(
        self,
        spark: SparkSession,
        rank_file: str | None = None,
        chunk_chars: int = CHUNK_CHARS,
    ):
        if chunk_chars < 1:
            raise ValueError("chunks need at least one character")
        path = Path(rank_file or Path(os.environ["TOKENIZER_DIR"], RANK_FILE))
        lines = (line.split() for line in path.read_bytes().splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._shared = spark.sparkContext.broadcast({"ranks": ranks})
        self._chunk_chars = chunk_chars

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add ``token_ids`` and ``n_tokens``, encoding texts of any length without truncation.

        Null or empty text has no tokens. Duplicate rows get identical tokens, and empty input gives
        empty output. Other columns are preserved unless they share a name with an output column.
        """
        encode = partial(_encode_texts, self._shared, self._chunk_chars)
        return _with_token_count(
            docs.withColumn("token_ids", map_texts(docs, encode, "array<int>"))
        )

    def decode(self, rows: DataFrame) -> DataFrame:
        """Add ``decoded``, the raw bytes of ``token_ids``.

        The output is binary because a token sequence may end partway through a character. It is
        null if the array is null or contains a null or unknown id.
        """
        shared = self._shared
        limit_batch_bytes(rows.sparkSession)

        def decode(id_lists: pa.Array) -> pa.Array:
            return _decode_lists(shared, id_lists)

        return rows.withColumn("decoded", F.arrow_udf(decode, "binary")("token_ids"))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Compute ``decode(encode(docs))`` in one Python worker instead of two."""
        shared = self._shared
        chunk_chars = self._chunk_chars

        def encode_decode(texts: pa.Array) -> pa.Array:
            ids = _encode_texts(shared, chunk_chars, texts)
            columns = ids, _decode_lists(shared, ids)
            return pa.StructArray.from_arrays(columns, ["token_ids", "decoded"])

        result = map_texts(
            docs, encode_decode, "struct<token_ids: array<int>, decoded: binary>"
        )
        return _with_token_count(with_struct_fields(docs, result))


def safe_chunks(text: str, chunk_chars: int) -> Iterator[str]:
    """Split text at the first safe pre-token boundary after every ``chunk_chars`` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + chunk_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class _Codec:
    """A wrapper around the tiktoken encodings for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._splitting = self._encoding(SPLIT_PATTERN)

    def encode(self, text: str, chunk_chars: int) -> np.ndarray:
        chunks = safe_chunks(text, chunk_chars)
        return np.concatenate(
            [np.array(self._encode_chunk(chunk), np.int32) for chunk in chunks]
        )

    def decode(self, ids: pa.Array | None) -> bytes | None:
        if ids is None or ids.null_count:
            return None
        try:
            return self._splitting.decode_bytes(ids.to_numpy().tolist())
        except (KeyError, OverflowError):
            return None

    def _encode_chunk(self, chunk: str) -> list[int]:
        """Encode a chunk, treating each very long whitespace run as a single pre-token."""
        ids = []
        for index, part in enumerate(_LONG_WHITESPACE_RUN.split(chunk)):
            ids += (self._unsplit if index % 2 else self._splitting).encode_ordinary(
                part
            )
        return ids

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding("(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def _with_token_count(encoded: DataFrame) -> DataFrame:
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


def _encode_texts(shared: Broadcast, chunk_chars: int, texts: pa.Array) -> pa.Array:
    codec = _get_codec(shared)
    id_arrays = [codec.encode(text, chunk_chars) for text in texts.to_pylist()]
    return list_array(
        np.concatenate(id_arrays), np.array([len(ids) for ids in id_arrays])
    )


def _decode_lists(shared: Broadcast, id_lists: pa.Array) -> pa.Array:
    codec = _get_codec(shared)
    return pa.array([codec.decode(ids.values) for ids in id_lists], pa.binary())


def _get_codec(shared: Broadcast) -> _Codec:
    """Return the codec, cached in the broadcast value so that each worker builds it only once."""
    state = shared.value
    if "codec" not in state:
        state["codec"] = _Codec(state["ranks"])
    return state["codec"]
