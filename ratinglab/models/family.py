"""Fit multiple bias models in the same number of passes as a single model.

A bias model predicts ``mu`` plus a series of effects. Effects are fitted sequentially, once each, as

    sum(rating - mu - earlier effects) / (rows + lam)

per key. Models that differ only in regularization or training rows, such as the folds and grid
points of a cross-validation, are fitted together: each key stores an array of counts and an array
of residual sums, with one slot per variant that cannot share another's. The first effect stores raw
rating sums instead, which have few digits and so are much cheaper to send to every block.

Each ID effect takes one pass over the ratings. Trailing categorical effects share a single pass,
which sums the residuals per category combination. Every block of a ``Placement`` contains most
combinations, so blocks shuffle only the per-combination counts and the marginal sums per category.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.columns import array_sql, explode_range, number_sql
from ratinglab.functions.scale import clamp
from ratinglab.models.effects import (
    Effect,
    Rows,
    join_effect_tables,
    prepare_for_lookups,
    get_effect_hot_keys,
    drop_unused_timestamp,
)
from ratinglab.operators.features import get_catalogue_lookups
from ratinglab.operators.joins import HotKeys
from ratinglab.operators.placement import BLOCK_COL, Placement
from ratinglab.sources.scratch import materialize

# A variant index, or the name of a column holding each row's variant index.
VariantSelector = int | str

# Names the key that a marginal totals row is grouped by. Null for rows grouped by all keys.
_MARGINAL_KEY_COL = "_margin"


@dataclass(frozen=True)
class ModelVariant:
    """The configuration of one model in a family.

    ``lam`` is the regularization strength, either shared by all effects or given per effect.
    ``trains_on`` is the SQL predicate that selects the training rows.
    """

    lam: float | tuple[float, ...]
    trains_on: str = "true"

    def lam_at(self, step: int) -> float:
        """Return the regularization strength for the effect at ``step``."""
        lam = self.lam[step] if isinstance(self.lam, tuple) else self.lam
        if lam < 0:
            raise ValueError("shrinkage cannot be negative")
        return float(lam)


class BiasFamily:
    """Bias models with the same effects, fitted together by ``fit``."""

    def __init__(
        self,
        effects: Sequence[Effect],
        variants: Sequence[ModelVariant],
        movies: DataFrame | None,
    ):
        self.effects = tuple(effects)
        self.variants = tuple(variants)
        self.movies = movies
        self.n_ratings: list[int] = [0] * len(variants)
        self.means: list[float | None] = [0.0] * len(variants)
        self._tables: dict[Effect, DataFrame] = {}

    @classmethod
    def fit(
        cls,
        ratings: Rows,
        effects: Sequence[Effect],
        variants: Sequence[ModelVariant],
        movies: DataFrame | None = None,
    ) -> "BiasFamily":
        """Fit all variants on valid ratings, looking up any missing key columns in ``movies``."""
        family = cls(effects, variants, movies)
        filters_on_time = any(
            "epoch_s" in variant.trains_on.lower() for variant in variants
        )
        if not (isinstance(ratings, Placement) or filters_on_time):
            ratings = drop_unused_timestamp(ratings, effects)
        ratings_df = ratings.rows if isinstance(ratings, Placement) else ratings
        catalogues = get_catalogue_lookups(
            ratings_df, movies, [effect.key for effect in effects]
        )
        with prepare_for_lookups(
            ratings, effects[:-1], len(variants), catalogues=catalogues
        ) as rows:
            family._fit_in_turn(rows)
        return family

    def score(self, rows: Rows, variant: Column | None = None) -> DataFrame:
        """Score each row with the variants whose indexes ``variant`` yields (all by default).

        Adds ``variant``; ``pred``, which is null if a key was not seen in training; and ``served``,
        which treats unseen effects as 0 and is clamped to the rating scale. One row per variant is
        much faster than one column per variant, whose generated code is too large for the JIT.
        """
        variant = explode_range(len(self.variants)) if variant is None else variant
        mean = self._mean_sql("variant")
        names = [f"{effect.name}_effect" for effect in self.effects]
        effect_cols = dict(zip(names, map(F.expr, self._fitted_effects_sql("variant"))))
        served_sql = " + ".join([mean, *(f"coalesce({name}, 0)" for name in names)])
        return (
            join_effect_tables(rows, self._tables, self.movies)
            .withColumn("variant", variant)
            .withColumns(effect_cols)
            .withColumns(
                {
                    "pred": F.expr(" + ".join([mean, *names])),
                    "served": F.expr(served_sql),
                }
            )
            .withColumn("served", clamp("served"))
        )

    def effect_table(self, step: int, variant_index: int) -> DataFrame:
        """Return the key, ``n_ratings`` and ``value`` for one effect of one variant."""
        effect = self.effects[step]
        table = self._tables[effect].selectExpr(
            effect.key,
            f"{effect.name}_counts[{self._slots(0)[variant_index]}] AS n_ratings",
            f"{self._effect_sql(step, variant_index)} AS value",
        )
        return table.where("n_ratings > 0")

    def _fit_in_turn(self, ratings: Rows) -> None:
        effects = self.effects
        hot_keys = get_effect_hot_keys(ratings, self.movies)
        totals, keys = None, []
        for step, effect in enumerate(effects):
            if effect.key in keys:
                totals = self._subtract_effect(totals, keys, step - 1)
            else:
                only_categories_left = all(e.is_category for e in effects[step:])
                keys = (
                    [e.key for e in effects[step:]]
                    if only_categories_left
                    else [effect.key]
                )
                totals = materialize(self._sum_residuals(ratings, keys, step, hot_keys))
            self._tables[effect] = self._totals_by_key(totals, keys, step)
            if step == 0:
                totals = self._subtract_means(totals, keys)

    def _slots(self, step: int) -> list[int]:
        """Return each variant's array slot at ``step``. Step 0 slots also index the counts.

        Variants with identical settings before this step have equal residuals and share a slot.
        """
        signatures = [(v.trains_on, *map(v.lam_at, range(step))) for v in self.variants]
        slot_by_signature = {
            sig: slot for slot, sig in enumerate(dict.fromkeys(signatures))
        }
        return [slot_by_signature[sig] for sig in signatures]

    def _owners(self, step: int) -> list[int]:
        """Return the index of the first variant that uses each array slot at ``step``."""
        slots = self._slots(step)
        return [slots.index(slot) for slot in range(max(slots) + 1)]

    def _mean_sql(self, selector: VariantSelector) -> str:
        return _select_option_sql([number_sql(mean) for mean in self.means], selector)

    def _fitted_effects_sql(self, selector: VariantSelector) -> list[str]:
        return [self._effect_sql(step, selector) for step in range(len(self._tables))]

    def _effect_sql(self, step: int, selector: VariantSelector) -> str:
        name = self.effects[step].name
        sum_slot = _select_option_sql(
            [str(slot) for slot in self._slots(step)], selector
        )
        count_slot = _select_option_sql(
            [str(slot) for slot in self._slots(0)], selector
        )
        lam = _select_option_sql(
            [number_sql(variant.lam_at(step)) for variant in self.variants], selector
        )
        total = f"{name}_sums[{sum_slot}]"
        count = f"{name}_counts[{count_slot}]"
        if step == 0:
            total = f"({total} - {count} * {self._mean_sql(selector)})"
        return f"{total} / ({count} + {lam})"

    def _sum_residuals(
        self, ratings: Rows, keys: list[str], step: int, hot_keys: HotKeys
    ) -> DataFrame:
        """Aggregate ``counts`` and residual ``sums`` in one pass, given the effects fitted so far."""

        def residual_sum_sql(index: int) -> str:
            terms = ["rating", self._mean_sql(index), *self._fitted_effects_sql(index)]
            return f"sum({' - '.join(terms)}) FILTER (WHERE {self.variants[index].trains_on})"

        counts = [
            f"count_if({self.variants[index].trains_on})" for index in self._owners(0)
        ]
        arrays = {
            "counts": counts,
            "sums": list(map(residual_sum_sql, self._owners(step))),
        }
        by_block = isinstance(ratings, Placement) and keys in (
            [ratings.key],
            [ratings.partner],
        )
        use_marginals = isinstance(ratings, Placement) and step > 0 and len(keys) > 1
        use_marginals = use_marginals and len(arrays["sums"]) > 1
        keep_block = by_block or use_marginals
        joined = join_effect_tables(
            ratings, self._tables, self.movies, keys, hot_keys, keep_block
        )
        aggs, array_exprs = [], []
        for array_name, elements in arrays.items():
            names = [f"{array_name}_{slot}" for slot in range(len(elements))]
            aggs += [
                F.expr(f"{element} AS {name}") for element, name in zip(elements, names)
            ]
            array_exprs.append(f"{array_sql(names)} AS {array_name}")
        if use_marginals:
            block_totals = joined.groupBy(*keys, BLOCK_COL).agg(*aggs).drop(BLOCK_COL)
            return _aggregate_marginal_sums(block_totals, keys).selectExpr(
                *keys, _MARGINAL_KEY_COL, *array_exprs
            )
        totals = (
            ratings.totals(joined, keys[0], aggs)
            if by_block
            else joined.groupBy(*keys).agg(*aggs)
        )
        return totals.selectExpr(*keys, *array_exprs)

    def _subtract_means(self, totals: DataFrame, keys: list[str]) -> DataFrame:
        """Compute and store each variant's ``mu`` from the first-pass sums, then centre the sums."""
        slots = range(len(self._owners(0)))
        counts, means = totals.selectExpr(
            array_sql(f"coalesce(sum(counts[{slot}]), 0)" for slot in slots),
            array_sql(f"sum(sums[{slot}]) / sum(counts[{slot}])" for slot in slots),
        ).first()
        self.n_ratings = [counts[slot] for slot in self._slots(0)]
        self.means = [means[slot] for slot in self._slots(0)]
        centred = (
            f"sums[{slot}] - counts[{slot}] * {number_sql(means[slot])}"
            for slot in slots
        )
        return totals.selectExpr(*keys, "counts", f"{array_sql(centred)} AS sums")

    def _subtract_effect(
        self, totals: DataFrame, keys: list[str], step: int
    ) -> DataFrame:
        """Subtract a categorical effect from the residual sums per category combination."""
        key = self.effects[step].key
        window = f"OVER (PARTITION BY {key})"
        key_filter = _marginal_filter_sql(totals, key)

        def residual_sql(index: int) -> str:
            total = f"sums[{self._slots(step)[index]}]"
            count = f"counts[{self._slots(0)[index]}]"
            lam = number_sql(self.variants[index].lam_at(step))
            filtered_total = f"if({key_filter}, {total}, NULL)"
            effect = f"sum({filtered_total}) {window} / (sum({count}) {window} + {lam})"
            return f"if({count} = 0, {total}, {total} - {count} * {effect})"

        sums = array_sql(map(residual_sql, self._owners(step + 1)))
        return totals.selectExpr(*totals.drop("sums").columns, f"{sums} AS sums")

    def _totals_by_key(
        self, totals: DataFrame, keys: list[str], step: int
    ) -> DataFrame:
        effect = self.effects[step]
        if keys != [effect.key]:
            array_sizes = {
                "counts": len(self._owners(0)),
                "sums": len(self._owners(step)),
            }
            key_rows = totals.where(_marginal_filter_sql(totals, effect.key))
            totals = key_rows.groupBy(effect.key).agg(
                *(
                    F.expr(array_sql(f"sum({column}[{slot}])" for slot in range(size)))
                    for column, size in array_sizes.items()
                )
            )
        return totals.toDF(effect.key, f"{effect.name}_counts", f"{effect.name}_sums")


def _aggregate_marginal_sums(block_totals: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate counts per combination of ``keys``, and sums into one marginal row per key value.

    Marginal rows are tagged in ``_MARGINAL_KEY_COL``. Combination rows keep sums of zero (null if
    they have no ratings) so that effects can be subtracted from them. A key's marginal and
    combination rows therefore still add up to its totals.
    """
    exploded = block_totals.withColumn(
        _MARGINAL_KEY_COL, F.explode(F.array(F.lit(None), *map(F.lit, keys)))
    )
    group_cols = (
        F.expr(f"if({_marginal_filter_sql(exploded, key)}, {key}, NULL) AS {key}")
        for key in keys
    )

    def masked_sum(name: str) -> Column:
        is_masked = (
            f"{_MARGINAL_KEY_COL} IS NULL"
            if name.startswith("sums")
            else f"{_MARGINAL_KEY_COL} IS NOT NULL"
        )
        return F.expr(f"sum(if({is_masked}, 0 * {name}, {name})) AS {name}")

    return exploded.groupBy(*group_cols, _MARGINAL_KEY_COL).agg(
        *map(masked_sum, block_totals.drop(*keys).columns)
    )


def _marginal_filter_sql(totals: DataFrame, key: str) -> str:
    """Return a SQL predicate that excludes the marginal rows of keys other than ``key``."""
    return (
        f"({_MARGINAL_KEY_COL} IS NULL OR {_MARGINAL_KEY_COL} = '{key}')"
        if _MARGINAL_KEY_COL in totals.columns
        else "true"
    )


def _select_option_sql(options: list[str], selector: VariantSelector) -> str:
    return (
        options[selector]
        if isinstance(selector, int)
        else f"{array_sql(options)}[{selector}]"
    )
