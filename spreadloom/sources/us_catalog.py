"""Built-in series catalog for a single panel: the United States corporate bond market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spreadloom.series import STANDARD_SERIES, get_series_kind
from spreadloom.sources.inputs import SCHEMAS

# Maps each standard series to its public FRED series ID.
US_SOURCES = {
    "IG_OAS": "BAMLC0A0CM",
    "HY_OAS": "BAMLH0A0HYM2",
    "BAA_YIELD": "BAA",
    "DGS10": "DGS10",
    "DGS2": "DGS2",
    "DGS5": "DGS5",
    "USREC": "USREC",
    "AAA_OAS": "BAMLC0A1CAAA",
    "AA_OAS": "BAMLC0A2CAA",
    "A_OAS": "BAMLC0A3CA",
    "BBB_OAS": "BAMLC0A4CBBB",
}
# Public CSV endpoint for these series, hosted by the Federal Reserve Bank of St. Louis (FRED).
US_URL = "https://fred.stlouisfed.org/graph/fredgraph.csv?id={source_id}"


def build_us_catalog(spark: SparkSession, panel_id: int = 1) -> DataFrame:
    """Build the ``series_catalog`` rows for the US panel."""
    rows = [
        (panel_id, US_SOURCES[name], name, ordinal, get_series_kind(name))
        for ordinal, name in enumerate(STANDARD_SERIES, start=1)
    ]
    return spark.createDataFrame(rows, SCHEMAS["series_catalog"])
