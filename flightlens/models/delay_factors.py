"""Variance in each delay cause explained by carrier, airport, hour, season and distance."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import starmap

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from flightlens.functions.clocks import clock_hour, is_valid_clock
from flightlens.functions.delays import is_cancelled
from flightlens.models.additive import Formula, backfit
from flightlens.operators.distribution import union_all
from flightlens.schemas import CAUSES
from flightlens.scratch import intermediates

DISTANCE_BAND_MILES = 250

# Reported effects are shrunk as if every level had this many extra average flights, so that an
# airport with only a few badly delayed flights does not rank worst.
PRIOR_FLIGHTS = 200

# Convergence tolerance per sweep, as a fraction of the sum of squares one level explains by chance.
_TOLERANCE = 0.25

_FINDING_SCHEMA = pa.schema(
    {
        "cause": pa.string(),
        "factor": pa.string(),
        "factor_rank": pa.int32(),
        "flights": pa.int64(),
        "levels": pa.int32(),
        "explained_share": pa.float64(),
        "explained_share_alone": pa.float64(),
        "f_statistic": pa.float64(),
        "effect_spread": pa.float64(),
        "worst_level": pa.string(),
        "worst_effect": pa.float64(),
    }
)


def factor_columns() -> dict[str, Column]:
    """Return each factor's expression, using the origin airport and scheduled departure hour."""
    distance = F.when(F.col("distance") > 0, F.col("distance"))
    return {
        "carrier": F.col("operating_airline"),
        "airport": F.col("originairportid"),
        "hour": F.when(is_valid_clock("crsdeptime"), clock_hour("crsdeptime") % 24),
        "season": F.month("flightdate"),
        "distance": distance - distance % DISTANCE_BAND_MILES,
    }


def rank_factors(flights: DataFrame) -> DataFrame:
    """Rank factors using an additive model of delay minutes per non-cancelled flight.

    Returns one row per cause and factor. ``explained_share`` is the fraction of the cause's
    variance that the factor explains beyond the other four, adjusted for its number of levels
    (omega squared). ``factor_rank`` orders a cause's factors by it. ``explained_share_alone``
    ignores the other factors; if it is much larger, the factor is only a proxy for them. An
    ``f_statistic`` near 1 is consistent with chance. ``effect_spread`` is the flight-weighted
    standard deviation of the factor's effects. ``worst_level`` has the largest effect, adding
    ``worst_effect`` minutes per flight.
    """
    factors = factor_columns()
    flown = flights.filter(~is_cancelled()).withColumns(factors).fillna(0, list(CAUSES))
    sums = [F.expr(f"double(sum({cause})) AS {cause}") for cause in CAUSES]
    sums_of_squares = [
        F.expr(f"sum(pow({cause}, 2)) AS {cause}_squares") for cause in CAUSES
    ]
    all_factors = frozenset(factors)
    subsets = [
        all_factors,
        *(subset for f in factors for subset in (frozenset([f]), all_factors - {f})),
    ]
    regularised = [Formula(cause, tuple(factors), PRIOR_FLIGHTS) for cause in CAUSES]
    formulas = regularised + [
        Formula(cause, subset) for cause in CAUSES for subset in subsets
    ]

    with intermediates(flights.sparkSession) as store:
        cells = store(
            flown.groupBy(*factors).agg(
                F.count("*").alias("weight"), *sums, *sums_of_squares
            )
        )
        measure_cols = cells.columns[len(factors) :]
        totals = cells.agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in measure_cols)
        ).first()
        flight_count = totals["weight"]
        means = {cause: totals[cause] / max(flight_count, 1) for cause in CAUSES}
        total_ss = {
            c: max(totals[f"{c}_squares"] - means[c] * totals[c], 0.0) for c in CAUSES
        }
        centred = cells.withColumns(
            {c: F.col(c) - F.col("weight") * means[c] for c in CAUSES}
        )
        tolerances = [
            _TOLERANCE * total_ss[f.target] / max(flight_count, 1) + 1e-9
            for f in formulas
        ]
        fit = backfit(centred, formulas, tolerances, store)
        summaries = _summarise_effects(fit.effects)

    explained_ss = dict(zip(formulas, fit.explained))
    factor_dof = {factor: max(summaries[factor].groups - 1, 0) for factor in factors}

    def compute_anova(
        cause: str, subset: frozenset[str], factor: str
    ) -> tuple[float, float | None]:
        """Return the factor's omega squared and F statistic, given the rest of ``subset``."""
        residual_dof = flight_count - 1 - sum(factor_dof[name] for name in subset)
        if not factor_dof[factor] or residual_dof < 1 or not total_ss[cause]:
            return 0.0, None
        model_ss = explained_ss[Formula(cause, subset)]
        factor_ss = max(
            model_ss - explained_ss.get(Formula(cause, subset - {factor}), 0.0), 0.0
        )
        mse = max(total_ss[cause] - model_ss, 0.0) / residual_dof
        omega_squared = max(factor_ss - factor_dof[factor] * mse, 0.0) / (
            total_ss[cause] + mse
        )
        return omega_squared, factor_ss / factor_dof[factor] / mse if mse else None

    def build_finding(cause: str, factor: str) -> dict:
        omega_squared, f_statistic = compute_anova(cause, all_factors, factor)
        return {
            "cause": cause,
            "factor": factor,
            "flights": flight_count,
            "levels": summaries[factor].levels,
            "explained_share": omega_squared,
            "explained_share_alone": compute_anova(cause, frozenset([factor]), factor)[
                0
            ],
            "f_statistic": f_statistic,
            **summaries[factor][cause].asDict(),
        }

    findings = pa.Table.from_pylist(
        [build_finding(c, f) for c in CAUSES for f in factors], _FINDING_SCHEMA
    )
    rank_window = Window.partitionBy("cause").orderBy(
        F.desc("explained_share"), F.desc("f_statistic"), "factor"
    )
    rank = F.row_number().over(rank_window)
    return flights.sparkSession.createDataFrame(findings).withColumn(
        "factor_rank", rank
    )


def _summarise_effects(effects: Mapping[str, DataFrame]) -> dict[str, Row]:
    """Return each factor's group and level counts, and its effect spread and worst level per cause.

    The regularised effects come first in the ``effect`` array. A null level counts toward
    ``groups`` but not ``levels``.
    """

    def build_summary_sql(index: int, cause: str) -> str:
        effect = f"if(level IS NULL, NULL, effect[{index}])"
        weight = "nvl2(level, weight, NULL)"
        mean, mean_square = (
            f"sum(weight * pow({effect}, {n})) / sum({weight})" for n in (1, 2)
        )
        return f"""struct(
            sqrt(abs({mean_square} - pow({mean}, 2))) AS effect_spread,
            max(struct({effect}, string(level) AS level)).level AS worst_level,
            max({effect}) AS worst_effect) AS {cause}"""

    levels = union_all(
        df.selectExpr(
            f"'{factor}' AS factor", "string(level) AS level", "weight", "effect"
        )
        for factor, df in effects.items()
    )
    agg_exprs = [
        "count(*) groups",
        "count(level) levels",
        *starmap(build_summary_sql, enumerate(CAUSES)),
    ]
    summaries = levels.groupBy("factor").agg(*map(F.expr, agg_exprs))
    empty_summary = Row(
        groups=0, levels=0, **dict.fromkeys(CAUSES, Row(worst_level=None))
    )
    return dict.fromkeys(effects, empty_summary) | {
        row.factor: row for row in summaries.collect()
    }
