"""Bootstrap standard errors of each effect's RMSE gain, to separate real improvements from noise."""

from collections.abc import Iterable, Iterator
from functools import partial
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.numeric import squared
from ratinglab.functions.scale import clamp
from ratinglab.models.bias import BiasModel
from ratinglab.session import register_pickle_by_value
from ratinglab.sources.tables import create_small_table

N_REPLICATES = 1000

_ROWS_PER_CHUNK = 256


def bootstrap_effect_gains(
    model: BiasModel, test: DataFrame, n_replicates: int = N_REPLICATES, seed: int = 1
) -> DataFrame:
    """Estimate each effect's reduction in test RMSE (``gain``) and its bootstrap ``std_error``.

    Uses the Poisson bootstrap: every row gets a random weight in each replicate, so all replicates
    are aggregated in the same pass as the point estimate. Replicate sizes vary, so each deviation
    is rescaled to the size of the test set.
    """
    gains = std_errors = [None] * len(model.fitted)
    predictions = (
        model.prediction(step, True) for step in range(len(model.fitted) + 1)
    )
    errors = (F.col("rating") - clamp(prediction) for prediction in predictions)
    losses = model.attach(test).select(
        F.lit(1.0).alias("size"),
        *(squared(error).alias(f"loss_{step}") for step, error in enumerate(errors)),
    )
    register_pickle_by_value(__name__)
    schema = ", ".join(
        ["replicate bigint", *(f"{name} double" for name in losses.columns)]
    )
    partition_sums = losses.dropna().mapInArrow(
        partial(_compute_replicate_sums, n_replicates, seed), schema
    )
    totals = np.array(
        sorted(partition_sums.groupBy("replicate").sum(*losses.columns).collect())
    )
    if len(totals):
        totals = totals[totals[:, 1] > 0]
        sizes = totals[:, 1:2]
        replicate_gains = -np.diff(np.sqrt(totals[:, 2:] / sizes))
        deviations = (replicate_gains[1:] - replicate_gains[0]) * np.sqrt(
            sizes[1:] / sizes[0]
        )
        gains = replicate_gains[0].tolist()
        std_errors = deviations.std(axis=0).tolist()
    rows = zip(model.fitted, gains, std_errors)
    return create_small_table(
        test.sparkSession, rows, "effect string, gain double, std_error double"
    )


def _compute_replicate_sums(
    n_replicates: int, seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's weighted column sums per replicate. Replicate 0 is unweighted."""
    rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
    cdf = np.cumsum([exp(-1) / factorial(count) for count in range(10)])
    inverse_cdf = np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype("uint8")
    sums, column_names = 0.0, None
    for batch in batches:
        values = np.column_stack(batch.columns)
        column_names = batch.column_names
        for start in range(0, len(values), _ROWS_PER_CHUNK):
            chunk = values[start : start + _ROWS_PER_CHUNK]
            draws = rng.integers(
                2**16, size=(n_replicates + 1, len(chunk)), dtype=np.uint16
            )
            weights = inverse_cdf.take(draws).astype(float)
            weights[0] = 1
            sums = sums + weights @ chunk
    if np.ndim(sums):
        yield pa.record_batch(
            [np.arange(n_replicates + 1), *sums.T], ["replicate", *column_names]
        )
