"""Run a transformation on one hash partition of its keys at a time to limit shuffle files and spill."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.operators.distribution import union_all

Store = Callable[[DataFrame], DataFrame]


def pass_count(size_bytes: int, budget_bytes: int) -> int:
    """Return the number of passes needed to shuffle ``size_bytes`` within the per-pass budget."""
    return size_bytes // budget_bytes + 1


def assign_pass(keys: Sequence[Column | str], num_passes: int) -> Column:
    """Return each row's pass index, based on a hash of its keys."""
    return F.pmod(F.xxhash64(*keys), num_passes).cast("int")


def run_in_passes(
    transform: Callable[..., DataFrame],
    dfs: Sequence[DataFrame],
    keys: Sequence[str],
    num_passes: int,
    store: Store,
) -> DataFrame:
    """Compute ``transform(*dfs)`` in passes. It must never combine rows with different keys.

    Each pass rescans the inputs. A ``store`` from ``intermediates`` releases the shuffle files
    of one pass before the next begins.
    """
    return union_all(
        store(
            transform(
                *(df.filter(assign_pass(keys, num_passes) == pass_index) for df in dfs)
            )
        )
        for pass_index in range(num_passes)
    )
