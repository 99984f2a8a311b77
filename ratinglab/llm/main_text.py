"""Main text extraction from web pages using a conditional random field (CRF) over leaf blocks.

A page is a sequence of text blocks (``dom``), each with features from its ancestors and its text
(``block_features``). The CRF (``crf``) combines these with the tree distance between adjacent
blocks, and Viterbi decoding labels the whole page jointly. As a result, a one-word paragraph gets
the same label as its article, and a long comment the same label as its thread.
"""

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.llm import crf
from ratinglab.llm.batches import limit_batch_bytes
from ratinglab.llm.block_features import describe
from ratinglab.llm.dom import Page
from ratinglab.llm.layouts import generate_page
from ratinglab.sources.filesystem import RemotePath
from ratinglab.sources.scratch import materialize, scratch_scope
from ratinglab.sources.versioned import VersionStore, committing

MAX_PAGES = 3000
PAGES_PER_SHARD = 500
PENALTY = 0.3
MAX_WEIGHTS = 2_000_000

# Blocks at least this long are unlikely to be a substring of the main text by chance.
_MIN_INFORMATIVE_CHARS = 40
_PAGES_PER_TASK = 400


@dataclass(frozen=True)
class MainTextModel:
    """CRF feature and transition weights, keyed by human-readable names."""

    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        labelled_pages: DataFrame,
        max_pages: int = MAX_PAGES,
        penalty: float = PENALTY,
    ) -> "MainTextModel":
        """Train on pages with ``html`` and ``main_text`` (one block per line) columns.

        Uses a uniform sample of at most ``max_pages`` whole pages. Rows are deduplicated, and rows
        with a null in either column are dropped. Shards of the sample are trained in parallel, and
        each weight is averaged over the shards that contain its feature (Mann et al., 2009).
        A model trained on no text keeps every block.
        """

        def fit_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("ticket")
            pages = [Page(html) for html in shard["html"].to_pylist()]
            labels = list(map(block_labels, pages, shard["main_text"].to_pylist()))
            weights = crf.train(list(map(describe, pages)), labels, penalty)
            columns = pa.array(weights, pa.string()), pa.array(
                weights.values(), pa.float64()
            )
            return pa.table(columns, ["feature", "weight"])

        with scratch_scope(labelled_pages.sparkSession):
            examples, n_pages = _sample_by_hash(
                labelled_pages.select("html", "main_text").dropna(), max_pages
            )
            n_shards = max(1, math.ceil(n_pages / PAGES_PER_SHARD))
            weights = (
                examples.groupBy(F.pmod("ticket", F.lit(n_shards)))
                .applyInArrow(fit_shard, "feature string, weight double")
                .groupBy("feature")
                .agg(F.round(F.avg("weight"), 6))
                .take(MAX_WEIGHTS + 1)
            )
        if len(weights) > MAX_WEIGHTS:
            raise ValueError(
                f"over {MAX_WEIGHTS} weights are too many to send; use fewer pages"
            )
        return cls(dict(sorted(weights)))

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add a ``text`` column with the main text blocks of ``html``, joined by blank lines.

        Blocks stay in document order. The text is empty if the page is null, empty or has no main
        text. Pages are parsed in full regardless of length, nesting depth or malformed markup. Each
        row is decoded independently without a shuffle, so duplicate rows give identical results and
        empty input returns no rows. Ties between labellings favour keeping text. An existing
        ``text`` column is overwritten; other columns are preserved.
        """
        limit_batch_bytes(pages.sparkSession)
        broadcast_weights = pages.sparkSession.sparkContext.broadcast(
            dict(self.weights)
        )

        def extract_batch(html_batch: pa.Array) -> pa.Array:
            texts = [
                _main_text(Page(html.as_py() or ""), broadcast_weights.value)
                for html in html_batch
            ]
            return pa.array(texts, pa.string())

        extract_udf = F.arrow_udf(extract_batch, "string").asNondeterministic()
        return pages.withColumn("text", extract_udf("html"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version under ``path``."""
        store = VersionStore(spark, path)
        with committing(spark, store.folder(store.next())) as version_dir:
            content = json.dumps(self.weights, ensure_ascii=False, indent=1)
            RemotePath(spark, f"{version_dir}/weights.json").write_text(content)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MainTextModel":
        """Load the latest committed version of a saved model."""
        weights_path = RemotePath(
            spark, f"{VersionStore(spark, path).find()}/weights.json"
        )
        return cls(json.loads(weights_path.read_text()))


def generate_training_pages(pages: DataFrame, n_pages: int = MAX_PAGES) -> DataFrame:
    """Generate synthetic training pages (``html``, ``main_text``) for an unlabelled crawl.

    Text from a uniform sample of at most ``n_pages`` crawled pages is rendered with ``layouts``. If
    the crawl has fewer pages, each is used to generate several variants.
    """

    def generate_batch(html_batch: pa.Array, seeds: pa.Array) -> pa.Array:
        generated = []
        for html, seed in zip(html_batch.to_pylist(), seeds.to_pylist()):
            blocks = Page(html).blocks
            generated.append(
                generate_page(
                    [b.text for b in blocks if 2 * b.link_chars < len(b.text)], seed
                )
            )
        return pa.array(
            generated, pa.struct({"html": pa.string(), "main_text": pa.string()})
        )

    limit_batch_bytes(pages.sparkSession)
    sample, n_sampled = _sample_by_hash(pages.select("html").dropna(), n_pages)
    variants = F.explode(
        F.sequence(F.lit(1), F.lit(n_pages // max(n_sampled, 1)))
    ).alias("variant")
    seeded = sample.select("*", variants).withColumn(
        "seed", F.concat_ws(":", "ticket", "variant")
    )
    generate_udf = F.arrow_udf(
        generate_batch, "struct<html: string, main_text: string>"
    ).asNondeterministic()
    repartitioned = seeded.repartition(math.ceil(n_pages / _PAGES_PER_TASK), "seed")
    return materialize(
        repartitioned.select(generate_udf("html", "seed").alias("page")).select(
            "page.*"
        )
    )


def block_labels(page: Page, main_text: str) -> list[bool]:
    """Label each block as main text or not by aligning the blocks with the lines of ``main_text``.

    Sequence alignment distinguishes a headline from a teaser that repeats it. Where line wrapping
    differs from the page, a long block is labelled as main text if the aligned lines contain it.
    """
    block_texts = [block.text for block in page.blocks]
    labels = []
    lines = [
        " ".join(words) for words in map(str.split, main_text.splitlines()) if words
    ]
    for opcode, block_start, block_end, line_start, line_end in SequenceMatcher(
        None, block_texts, lines
    ).get_opcodes():
        aligned_text = " ".join(lines[line_start:line_end])
        labels += [
            opcode == "equal"
            or (len(text) >= _MIN_INFORMATIVE_CHARS and text in aligned_text)
            for text in block_texts[block_start:block_end]
        ]
    return labels


def _main_text(page: Page, weights: Mapping[str, float]) -> str:
    labels = crf.viterbi(describe(page), weights)
    return "\n\n".join(
        block.text for block, is_main in zip(page.blocks, labels) if is_main
    )


def _sample_by_hash(df: DataFrame, limit: int) -> tuple[DataFrame, int]:
    """Return a deterministic sample of at most ``limit`` distinct rows, and its row count.

    The sampling hash is added as column ``ticket``. A single pass materializes about twice as many
    rows as needed, and only their hashes are sorted.
    """
    hashed = df.withColumn("ticket", F.xxhash64(*df.columns))
    approx_rank = (F.col("ticket") / 2.0**64 + 0.5) * F.lit(df.count())
    candidates = materialize(hashed.where(approx_rank <= 2 * limit + 100).distinct())
    sampled_hashes = candidates.select("ticket").orderBy("ticket").limit(limit)
    max_hash, n_rows = sampled_hashes.agg(F.max("ticket"), F.count("*")).first()
    return candidates.where(F.col("ticket") <= F.lit(max_hash)), n_rows
