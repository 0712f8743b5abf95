"""Additive least-squares models with one effect per categorical factor.

The models are fitted by backfitting: each factor's effects are set in turn to the group means of
the partial residuals, until convergence. Those means depend only on the per-level totals and the
co-occurrence weight of each pair of levels. Both are aggregated once, so a sweep does not rescan
the input. Every update is a join and an aggregation, and effects are stored as DataFrames, so
factors can have any cardinality. Multiple models on the same rows are fitted together.

When levels of two factors are nearly collinear, plain sweeps converge slowly, and larger inputs
need more sweeps to reach the tolerance. Slow fits are therefore accelerated with Nesterov
momentum, which starts each sweep from extrapolated effects. The final sweep never uses momentum.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.operators.distribution import union_all

UNACCELERATED_SWEEPS = 25


@dataclass(frozen=True)
class Formula:
    """Specification of a model of ``target`` on ``factors``.

    Effects are regularised as if each level had ``shrinkage`` extra rows with a value of 0.
    """

    target: str
    factors: Collection[str]
    shrinkage: float = 0.0


@dataclass(frozen=True)
class AdditiveFit:
    """Fit results for each formula, in input order.

    ``effects`` maps each factor to a DataFrame of ``level`` (null counts as a level), ``weight``
    and an ``effect`` array. ``explained`` holds each formula's explained sum of squares.
    """

    effects: Mapping[str, DataFrame]
    explained: Sequence[float]


def backfit(
    cells: DataFrame,
    formulas: Sequence[Formula],
    tolerances: Sequence[float],
    store: Callable[[DataFrame], DataFrame],
) -> AdditiveFit:
    """Fit the formulas until each explained sum of squares changes by less than its tolerance.

    ``cells`` holds rows grouped by the factors, with their ``weight`` and the weighted *sum* of
    each target. There is no intercept, so targets should be centred. ``store`` materializes each
    update as Parquet, so Spark can use the file size to decide whether to broadcast it.
    """
    factors = list(
        dict.fromkeys(factor for formula in formulas for factor in formula.factors)
    )
    levels = {
        factor: store(_level_totals(cells, factor, formulas)) for factor in factors
    }
    pair_weights = store(_cooccurrence_weights(cells, factors))
    updates: dict[str, DataFrame] = {}
    prev_updates: dict[str, DataFrame] = {}
    explained, momentum_steps = [0.0] * len(formulas), [0] * len(formulas)
    for sweep in itertools.count(1):
        estimates = {
            name: _apply_momentum(update, prev_updates.get(name), momentum_steps)
            for name, update in updates.items()
        }
        prev_updates = dict(updates)
        for factor_index, factor in enumerate(factors):
            other_effects = [
                estimate for name, estimate in estimates.items() if name != factor
            ]
            update = _update_factor_effects(
                levels[factor],
                pair_weights.filter(f"turn = {factor_index}"),
                other_effects,
            )
            estimates[factor] = updates[factor] = store(update)

        gains = dict(
            union_all(updates.values()).groupBy("formula").sum("gain").collect()
        )
        prev_explained, explained = explained, [
            gains.get(i) or 0.0 for i in range(len(formulas))
        ]
        changes = zip(prev_explained, explained, tolerances, strict=True)
        converged = [
            math.isclose(old, new, rel_tol=1e-9, abs_tol=tol)
            for old, new, tol in changes
        ]
        if all(converged) and not any(momentum_steps):
            effects = {
                name: store(_collect_effects_by_level(levels[name], update))
                for name, update in updates.items()
            }
            return AdditiveFit(effects, explained)
        if sweep >= UNACCELERATED_SWEEPS:
            momentum_steps = [
                0 if has_converged or new < old else steps + 1
                for steps, has_converged, old, new in zip(
                    momentum_steps, converged, prev_explained, explained
                )
            ]


def _apply_momentum(
    update: DataFrame, prev_update: DataFrame | None, momentum_steps: Sequence[int]
) -> DataFrame:
    """Extrapolate each effect, with momentum growing over its formula's consecutive improvements."""
    if not any(momentum_steps):
        return update
    momentum = f"array({', '.join(f'{steps / (steps + 3)}D' for steps in momentum_steps)})[formula]"
    joined = update.join(
        prev_update.selectExpr("key", "formula", "effect AS before"), ["key", "formula"]
    )
    return joined.withColumn(
        "effect", F.expr(f"effect + {momentum} * (effect - before)")
    )


def _level_key(factor: str) -> Column:
    """Encode the row's level as JSON so that factors of different types can share a key column."""
    return F.to_json(F.struct(factor), {"ignoreNullFields": "false"})


def _level_totals(
    cells: DataFrame, factor: str, formulas: Sequence[Formula]
) -> DataFrame:
    """Sum the target per level and formula; ``total`` is null if the formula omits the factor."""
    totals_sql = ", ".join(
        f"struct({index} AS formula, {formula.shrinkage}D AS shrinkage, double("
        f"{f'sum({formula.target})' if factor in formula.factors else 'NULL'}) AS total)"
        for index, formula in enumerate(formulas)
    )
    levels = cells.groupBy(factor).agg(
        F.expr(f"array({totals_sql}) AS totals"), F.sum("weight").alias("weight")
    )
    level = F.col(factor).alias("level")
    return levels.select(
        _level_key(factor).alias("key"), level, "weight", F.inline("totals")
    )


def _cooccurrence_weights(cells: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Sum the ``shared`` weight of each pair of levels (``key``, ``other``) of different factors.

    ``turn`` is the index of the factor that ``key`` belongs to.
    """
    keyed = cells.select("weight", F.array(*map(_level_key, factors)).alias("keys"))
    return (
        keyed.selectExpr("*", "posexplode(keys) AS (turn, key)")
        .selectExpr("*", "posexplode(keys) AS (other_turn, other)")
        .filter("turn != other_turn")
        .groupBy("turn", "key", "other", F.expr("other_turn < turn AS is_earlier"))
        .agg(F.sum("weight").alias("shared"))
    )


def _update_factor_effects(
    levels: DataFrame, pair_weights: DataFrame, other_effects: Sequence[DataFrame]
) -> DataFrame:
    """Recompute one factor's ``effect`` per level and formula from the others' latest effects.

    ``gain`` is the reduction in the residual sum of squares after the sweep's earlier factors, so
    the gains of a sweep add up to its explained sum of squares.
    """
    terms = levels.selectExpr(
        "key",
        "formula",
        "total",
        "weight",
        "shrinkage",
        "0D AS fitted",
        "true AS is_earlier",
    )
    if other_effects:
        effects = union_all(
            df.selectExpr("key AS other", "formula", "effect") for df in other_effects
        )
        fitted = pair_weights.join(effects, "other").selectExpr(
            "key", "formula", "shared * effect AS fitted", "is_earlier"
        )
        terms = terms.unionByName(fitted, allowMissingColumns=True)
    sums = terms.groupBy("key", "formula").agg(
        F.expr(
            "coalesce((sum(total) - sum(fitted)) / sum(weight + shrinkage), 0D) AS effect"
        ),
        F.expr("sum(total) - sum(if(is_earlier, fitted, 0D)) AS left_over"),
        F.expr("sum(weight) AS weight"),
    )
    gain_sql = "effect * (2 * left_over - weight * effect) AS gain"
    return sums.selectExpr("key", "formula", "effect", gain_sql)


def _collect_effects_by_level(levels: DataFrame, update: DataFrame) -> DataFrame:
    """Return one row per level, with its effects in an array ordered by formula."""
    effect = F.expr(
        "sort_array(collect_list(struct(formula, effect))).effect AS effect"
    )
    joined = levels.join(update, ["key", "formula"])
    return joined.groupBy("level").agg(effect, F.max("weight").alias("weight"))
