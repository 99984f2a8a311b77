"""Rows shuffled as serialized batches are compact and reach their target partition unchanged."""

import numpy as np
import pyarrow as pa
import pytest

from ratinglab.operators.parcels import repartition_by_id, unwrap, serialize_table
from tests.support import measure_shuffle_bytes


@pytest.mark.parametrize(
    "left_out", [(), ("counts", "time", "nested")], ids=["all", "plain"]
)
def test_repartition_by_id_preserves_types_and_values(spark, left_out):
    df = spark.range(0, 40, 1, 3).selectExpr(
        "if(id % 3 = 0, NULL, xxhash64(id)) AS large",
        "if(id < 20, NULL, int(id)) AS small",
        "array(double('nan'), NULL, -0.0D, double('inf'), 0.1D)[int(id % 5)] AS number",
        "array('', NULL, 'é')[int(id % 3)] AS text",
        "array(array(id / 3, NULL), array(), array(1.5D))[int(id % 3)] AS sums",
        "if(id % 7 = 0, NULL, array(id)) AS counts",
        "if(id > 30, date_add(DATE '2020-01-01', int(id)), NULL) AS day",
        "timestamp_seconds(id) AS time",
        "nullif(id > 9, id > 30) AS flag",
        "named_struct('id', id) AS nested",
        "int(id % 4) AS task",
    )
    df = df.union(df).drop(*left_out)
    repartitioned = repartition_by_id(df, 5, "task")
    assert repartitioned.dtypes == df.dtypes
    assert sorted(map(repr, repartitioned.collect())) == sorted(map(repr, df.collect()))
    assert repartitioned.where("task <> spark_partition_id()").isEmpty()


def test_repartition_by_id_then_group_by_uses_one_small_shuffle(spark):
    columns = (
        "id % 1000 AS key",
        "pmod(hash(id), 10) / 2 AS rating",
        "int(id % 4) AS task",
    )
    df = spark.range(0, 100_000, 1, 2).selectExpr(*columns)
    totals = repartition_by_id(df, 4, "task").groupBy("key", "task").sum("rating")
    (shuffle_bytes,) = measure_shuffle_bytes(spark, totals.toArrow)
    assert shuffle_bytes < 2 * 100_000


def test_serialize_table_compresses_arrays_of_similar_floats():
    rng = np.random.default_rng(1)
    sums = rng.normal(size=(2000, 1)) * (1 + rng.normal(size=(2000, 25)) / 1000)
    table = pa.table({"user": np.arange(2000), "sums": list(sums)})
    assert unwrap(serialize_table(table)).equals(table)
    assert len(serialize_table(table)) < 7 * sums.size
