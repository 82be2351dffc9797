"""Persist fitted model parameters as single-row tables under ``models/``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql.functions import lit

from spreadloom.sources.workspace import Workspace

Parameters = Mapping[str, float]


def save_model(workspace: Workspace, name: str, parameters: Parameters) -> Parameters:
    """Save a model and read it back, so scoring uses exactly the values a later job would load."""
    columns = [lit(float(value)).alias(key) for key, value in parameters.items()]
    model_df = workspace.spark.range(1, numPartitions=1).select(columns)
    workspace.table(f"models/{name}").overwrite(model_df)
    return load_model(workspace, name)


def load_model(workspace: Workspace, name: str) -> Parameters:
    """Load the parameters most recently saved under ``name``."""
    return workspace.table(f"models/{name}").read().first().asDict()
