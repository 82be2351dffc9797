"""Input readers shared by most queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spreadloom.operators.panel import build_filled_panel
from spreadloom.sources.inputs import read_input

# Last fetch date covered by previously saved data, for queries that serve or update it.
SAVED_THROUGH = date(2025, 5, 31)


def read_observations(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_input(spark, sf_dir, "observations")


def read_filled_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    return build_filled_panel(read_observations(spark, sf_dir))
