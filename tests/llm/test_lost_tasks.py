"""Tests that operators that shuffle give the same results when tasks fail midway and are retried."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from ratinglab.llm.language_model import BloomLanguageModel
from ratinglab.llm.licenses import scan_licenses
from ratinglab.llm.manifest import Manifest
from ratinglab.llm.near_duplicates import near_duplicate_groups
from ratinglab.llm.personal_data import redact_personal_data
from ratinglab.llm.sharding import assign_shards
from tests.support import assert_tables_equal
from tests.test_resilience import with_first_attempt_failures

OPERATORS = near_duplicate_groups, scan_licenses, redact_personal_data, assign_shards


def both_scores(docs):
    model = BloomLanguageModel.fit(docs)
    return model.vocabulary.score(model.score(docs))


def routed_scores(docs):
    return BloomLanguageModel.fit(docs).score_with_baseline(docs, max_broadcast_bytes=0)


def verified_digests(docs):
    return Manifest.build(docs).verify(docs).drop("siblings", "places")


def test_task_retries_do_not_change_results(corpus):
    docs = corpus.documents.withColumn("path", F.concat_ws("/", "source", "doc_id"))

    def assert_retry_safe(operator):
        retried = operator(with_first_attempt_failures(docs.repartition(3)))
        assert_tables_equal(retried.toArrow(), operator(docs).toArrow())

    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                assert_retry_safe,
                [*OPERATORS, both_scores, routed_scores, verified_digests],
            )
        )
