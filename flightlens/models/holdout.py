"""Evaluate models on a holdout set of flights later than all training data."""

from __future__ import annotations

import datetime
import json
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.folders import Folder

log = logging.getLogger(__name__)

QUALITY_REPORT = "held_out_quality.json"


def split_at(flights: DataFrame, cutoff: datetime.date) -> tuple[DataFrame, DataFrame]:
    """Split flights into those before ``cutoff`` and those on or after it."""
    return flights.filter(F.col("flightdate") < cutoff), flights.filter(
        F.col("flightdate") >= cutoff
    )


def report_quality(metrics_df: DataFrame, path: str) -> None:
    """Log model and baseline metrics, one row per predictor, and write them under ``path``."""
    metrics = [row.asDict() for row in metrics_df.orderBy("predictor").collect()]
    for row in metrics:
        log.info("Held-out quality: %s", row)
    Folder(metrics_df.sparkSession, path).write_text(
        QUALITY_REPORT, json.dumps(metrics, indent=2)
    )
    log.info("Stored in %s", path)
