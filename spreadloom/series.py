"""Definitions of a panel's series, derived columns, windows and units.

A panel is the set of time series for one market, sector or portfolio. Series names are upper
case; the corresponding panel column has the same name in lower case.
"""

from __future__ import annotations

from collections.abc import Iterable

GRADES = ("IG_OAS", "HY_OAS")
RECESSION = "USREC"
RATING_BUCKETS = ("AAA_OAS", "AA_OAS", "A_OAS", "BBB_OAS")
CREDIT_SPREADS = (*GRADES, *RATING_BUCKETS)
STANDARD_SERIES = (
    *GRADES,
    "BAA_YIELD",
    "DGS10",
    "DGS2",
    "DGS5",
    RECESSION,
    *RATING_BUCKETS,
)

# Each derived spread is its first series minus its second.
SPREADS = {
    "HY_IG_SPREAD": ("HY_OAS", "IG_OAS"),
    "BAA_10Y_SPREAD": ("BAA_YIELD", "DGS10"),
    "TWOS_TENS": ("DGS10", "DGS2"),
}
HEADLINE_METRICS = (*GRADES, *SPREADS)

ROLLING_WINDOW_ROWS = 90
MIN_WINDOW_VALUES = 30
ZSCORES = {f"{metric}_Z{ROLLING_WINDOW_ROWS}": metric for metric in HEADLINE_METRICS}

# Two standard deviations, plus a tolerance so rounding error cannot flag a z-score of exactly 2.
ZSCORE_THRESHOLD = 2.000001

PANEL_COLUMNS = (*STANDARD_SERIES, *SPREADS, *ZSCORES)
RATE_SERIES = tuple(name for name in STANDARD_SERIES if name != RECESSION)

# Trailing windows in calendar years, shortest first.
RANGE_YEARS = {"1Y": 1, "3Y": 3, "5Y": 5, "20Y": 20}

# Rates are stored in percent; these are the multipliers and symbols of the display units.
UNIT_FACTORS = {"Percent": 1.0, "bps": 100.0}
UNIT_SYMBOLS = {"Percent": "%", "bps": "bps"}


def get_column_names(names: Iterable[str]) -> list[str]:
    """Return the panel column names for the given series."""
    return [name.lower() for name in names]


def get_input_series(*names: str) -> tuple[str, ...]:
    """Return the standard series that the given columns depend on, in standard order."""
    metrics = [ZSCORES.get(name, name) for name in names]
    required_series = {
        series for metric in metrics for series in SPREADS.get(metric, (metric,))
    }
    return tuple(series for series in STANDARD_SERIES if series in required_series)


def get_series_kind(name: str) -> str:
    """Classify a panel column as ``rate``, ``flag`` or ``zscore``."""
    if name in ZSCORES:
        return "zscore"
    return "flag" if name == RECESSION else "rate"


def get_legend_label(name: str) -> str:
    """Return a series' display label for legends and tables."""
    return name.replace("_OAS", " OAS")


def get_range_years(label: str) -> int:
    """Return a trailing window's length in years. Raise ValueError for an unknown label."""
    if label not in RANGE_YEARS:
        raise ValueError(
            f"unknown window {label!r}; choose one of {', '.join(RANGE_YEARS)}"
        )
    return RANGE_YEARS[label]


def get_unit_factor(unit: str) -> float:
    """Return the multiplier from percent to ``unit``. Raise ValueError for an unknown unit."""
    if unit not in UNIT_FACTORS:
        raise ValueError(
            f"unknown unit {unit!r}; choose one of {', '.join(UNIT_FACTORS)}"
        )
    return UNIT_FACTORS[unit]
