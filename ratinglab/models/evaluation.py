"""Evaluation metrics and model comparison.

``predictions`` DataFrames hold the actual ``rating`` and ``pred``, which is null for unscored rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.columns import ColumnOrName, explode_rows
from ratinglab.functions.numeric import (
    SCORE_DECIMALS,
    percent_change,
    rmse,
    round_half_even,
)
from ratinglab.functions.scale import clamp
from ratinglab.models.bias import BiasModel
from ratinglab.models.family import BiasFamily
from ratinglab.operators.relational import append_rows

_DECIMALS = 3


def drop_unscored(predictions: DataFrame) -> DataFrame:
    """Drop rows with a null prediction."""
    return predictions.where(F.isnotnull("pred"))


def build_error_metrics(prediction_col: ColumnOrName = "pred") -> dict[str, Column]:
    """Return named aggregates for the scored and unscored row counts and the scored rows' RMSE."""
    return {
        "n_scored": F.count(prediction_col),
        "n_unscored": F.count("*") - F.count(prediction_col),
        "rmse": rmse(prediction_col),
    }


def summarize_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with ``build_error_metrics``, the clamped RMSE and the clamped row count."""
    metrics = build_error_metrics() | {
        "rmse_clamped": rmse(clamp("pred")),
        "n_clamped": F.count_if(clamp("pred") != F.col("pred")),
    }
    return predictions.agg(*(metric.alias(name) for name, metric in metrics.items()))


def compute_serving_errors(
    family: BiasFamily, test: DataFrame
) -> tuple[int, list[float | None]]:
    """Compute the test row count and each variant's RMSE on ``served`` in a single pass."""
    metrics = (
        family.score(test)
        .groupBy("variant")
        .agg(F.count("*"), rmse("served"))
        .collect()
    )
    rmse_by_variant = {variant: error for variant, _, error in metrics}
    n_test = metrics[0][1] if metrics else 0
    return n_test, [
        rmse_by_variant.get(variant) for variant in range(len(family.variants))
    ]


def evaluate_incremental_effects(
    model: BiasModel, train: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Compute error metrics as each effect is added to the model, scoring all steps in one pass.

    Step 0 is the mean baseline, evaluated on the training set. Later steps use the holdout set.
    """

    def evaluate_steps(
        df: DataFrame, split: str, names_by_step: dict[int, str]
    ) -> DataFrame:
        step_metrics = [
            {"model": name, "step": step, "eval_split": split}
            | build_error_metrics(model.prediction(step))
            for step, name in names_by_step.items()
        ]
        return df.agg(explode_rows(*step_metrics))

    return append_rows(
        evaluate_steps(train, "train", {0: "mean"}),
        evaluate_steps(
            model.attach(holdout), "holdout", dict(enumerate(model.fitted, start=1))
        ),
    )


def model_leaderboard(
    incremental_errors: DataFrame, tuned_errors: DataFrame
) -> DataFrame:
    """Rank the incremental models and the tuned model (raw and clamped) from worst to best RMSE.

    ``tuned_errors`` is the output of ``summarize_errors``, or empty if no model could be tuned.
    The result has one row per model; ``pct_change`` is the RMSE change from the previous position.
    """
    untuned = incremental_errors.select(
        F.lit(False).alias("is_tuned"), "step", "model", "rmse"
    )
    tuned = tuned_errors.agg(
        explode_rows(
            {
                "is_tuned": True,
                "step": 0,
                "model": "regularized",
                "rmse": F.max("rmse"),
            },
            {
                "is_tuned": True,
                "step": 1,
                "model": "clamped",
                "rmse": F.max("rmse_clamped"),
            },
        )
    )
    sort_key = F.struct(
        F.isnull("rmse"), -F.round("rmse", SCORE_DECIMALS), *untuned.columns
    )
    ranked = append_rows(untuned, tuned).agg(
        F.sort_array(F.collect_list(sort_key)).alias("board")
    )
    previous_rmse = F.get("board.rmse", F.col("index") - 1)
    return ranked.select("board", F.posexplode("board").alias("index", "entry")).select(
        "entry.model",
        (F.col("index") + 1).alias("position"),
        "entry.rmse",
        round_half_even(percent_change("entry.rmse", previous_rmse), _DECIMALS).alias(
            "pct_change"
        ),
    )
