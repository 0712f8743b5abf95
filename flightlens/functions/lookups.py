"""Column expressions for small fitted lookup tables, such as rates by hour or weekday."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def lookup(mapping: Mapping[str, float], key: Column, default: float) -> Column:
    """Look up ``key``, cast to string, in ``mapping``, falling back to ``default``."""
    map_col = F.from_json(F.lit(json.dumps(mapping)), "map<string, double>")
    return F.coalesce(F.try_element_at(map_col, key.cast("string")), F.lit(default))
