"""Cross-panel aggregations: rankings, rollups and indices by market.

Markets are skewed (one may hold a third of all panels), so no operator sorts or collects a whole
market in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    exp,
    floor,
    lag,
    last,
    lit,
    ln,
    lower,
    max_by,
    nullif,
    row_number,
    trim,
    unix_date,
)

from spreadloom.functions.dates import month_start
from spreadloom.functions.numbers import EPSILON, clip
from spreadloom.functions.panel import (
    SERIES_KEYS,
    date_ordered_window,
    cumulative_window,
    stack_rows,
)
from spreadloom.operators.medians import compute_exact_medians
from spreadloom.operators.panel import latest_value, clean_series_rows
from spreadloom.operators.quality import replace_spikes
from spreadloom.operators.resample import get_month_end_rows
from spreadloom.operators.rolling import with_zscores
from spreadloom.operators.selection import with_as_of_date
from spreadloom.series import GRADES, ZSCORE_THRESHOLD
from spreadloom.shared import materialize

_ROLLUP_LABEL = "(all)"


def with_market(
    df: DataFrame, panels: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Add each panel's ``market``. The inner join drops rows with an unknown ``panel_id``."""
    return df.join(panels.select("panel_id", "market", *extra_cols), "panel_id")


def clean_sector() -> Column:
    """Return ``sector`` trimmed and lowercased, with null or empty values set to ``unknown``."""
    normalized = nullif(lower(trim("sector")), lit(""))
    return coalesce(normalized, lit("unknown")).alias("sector")


def last_fetch_day(observations: DataFrame) -> Column:
    """Return the table's maximum ``snapshot_date`` as a scalar subquery."""
    return observations.agg(F.max("snapshot_date")).scalar()


def get_latest_quotes(observations: DataFrame, series: Sequence[str]) -> DataFrame:
    """Return the last non-null ``value`` in each series' latest snapshot, regardless of age.

    Uses a single aggregation.
    """
    grouped = clean_series_rows(observations, series).groupBy(*SERIES_KEYS)
    return grouped.agg(latest_value().alias("value")).filter(col("value").isNotNull())


def top_wideners(
    observations: DataFrame, panels: DataFrame, top_n: int = 10
) -> DataFrame:
    """Rank panels per market and grade by spread widening in the month up to the last fetch."""
    obs_date = col("obs_date")
    end_day = col("end_day")
    changes = (
        clean_series_rows(observations, GRADES)
        .withColumn("end_day", last_fetch_day(observations))
        .groupBy(*SERIES_KEYS)
        .agg(
            latest_value(obs_date <= add_months(end_day, -1)).alias("start_value"),
            latest_value(obs_date <= end_day).alias("end_value"),
        )
        .withColumn("change", col("end_value") - col("start_value"))
        .filter(col("change").isNotNull())
    )
    # Spark pushes the row_number limit down into each task, before the shuffle.
    rank_window = Window.partitionBy("market", "series").orderBy(
        desc("change"), "panel_id"
    )
    return (
        with_market(changes, panels)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "market",
            "series",
            "place",
            "panel_id",
            "start_value",
            "end_value",
            "change",
        )
    )


def roll_up_sectors(latest_quotes: DataFrame, panels: DataFrame) -> DataFrame:
    """Compute summary statistics of the latest values by market and sector, market, and overall."""
    grains = stack_rows(
        [
            {"grain": "sector", "market": col("market"), "sector": col("sector")},
            {"grain": "market", "market": col("market"), "sector": _ROLLUP_LABEL},
            {"grain": "total", "market": _ROLLUP_LABEL, "sector": _ROLLUP_LABEL},
        ]
    )
    keys = ["grain", "market", "sector", "series"]
    values = with_market(latest_quotes, panels, clean_sector()).select(
        grains, "series", "value"
    )
    value_counts = materialize(values.groupBy(*keys, "value").count())
    stats = value_counts.groupBy(*keys).agg(
        F.sum("count").alias("n_panels"),
        (F.sum(col("value") * col("count")) / F.sum("count")).alias("mean_value"),
        F.min("value").alias("low_value"),
        F.max("value").alias("high_value"),
    )
    return stats.join(compute_exact_medians(value_counts, keys), keys).select(
        *keys, "n_panels", "mean_value", "median_value", "low_value", "high_value"
    )


def stress_breadth(panel: DataFrame, panels: DataFrame) -> DataFrame:
    """Compute the share of stressed panels per market and month.

    A panel is stressed if the month-end z-score of its HY-IG spread exceeds ``ZSCORE_THRESHOLD``.
    """
    z = col("hy_ig_spread_z90")
    n_stressed = count_if(z > ZSCORE_THRESHOLD)
    month_end_scores = get_month_end_rows(with_zscores(panel, ["hy_ig_spread"])).filter(
        z.isNotNull()
    )
    return (
        with_market(month_end_scores, panels)
        .groupBy("market", "month_start")
        .agg(
            count("*").alias("n_panels"),
            n_stressed.alias("n_stressed"),
            (n_stressed / count("*")).alias("share_stressed"),
            avg(z).alias("mean_z"),
        )
    )


def compute_forward_changes(panel: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Summarize HY-IG spread changes over the next ``horizon_days`` by starting z-score band."""
    z = col("hy_ig_spread_z90")
    change = col("change")
    forward_window = (
        Window.partitionBy("panel_id")
        .orderBy(unix_date("obs_date"))
        .rangeBetween(0, horizon_days)
    )
    band = clip(floor(z + 1e-6), -3, 2).cast("int")
    return (
        with_zscores(with_as_of_date(panel), ["hy_ig_spread"])
        .withColumn(
            "change", last("hy_ig_spread").over(forward_window) - col("hy_ig_spread")
        )
        .filter(z.isNotNull() & (datediff("as_of_date", "obs_date") >= horizon_days))
        .groupBy("panel_id", band.alias("band"))
        .agg(
            count("*").alias("n_cases"),
            F.sum(change).alias("total_change"),
            count_if(change > EPSILON).alias("n_widened"),
        )
        .groupBy("band")
        .agg(
            F.sum("n_cases").alias("n_cases"),
            count("*").alias("n_panels"),
            (F.sum("total_change") / F.sum("n_cases")).alias("mean_change"),
            (F.sum("n_widened") / F.sum("n_cases")).alias("share_widened"),
        )
    )


def compute_log_moves(quotes: DataFrame) -> DataFrame:
    """Compute each series' log change (``move``) between consecutive monthly closes.

    A close is the month's last positive quote, after replacing spikes with the preceding value.
    Months without a close have no row, and a move across such a gap is assigned to the first month
    after it. The first month's move is null.
    """
    valid_quotes = replace_spikes(quotes).filter(col("value") > 0)
    closes = valid_quotes.groupBy(
        *SERIES_KEYS, month_start("obs_date").alias("month_start")
    )
    closes = closes.agg(ln(max_by("value", "obs_date")).alias("log_close"))
    move = col("log_close") - lag("log_close").over(
        date_ordered_window(SERIES_KEYS, "month_start")
    )
    return closes.select(*SERIES_KEYS, "month_start", move.alias("move"))


def build_spread_index(
    quotes: DataFrame, panels: DataFrame, base: float = 100.0
) -> DataFrame:
    """Build a monthly spread index per market, chain-linked from the median log move.

    Chain-linking prevents jumps when a panel enters or leaves the index, and log moves (see
    ``compute_log_moves``) make a rise and its reversal cancel out. Every month with a close gets a
    row, and the index starts at ``base``. A month with no moves carries the previous level forward.
    """
    keys = ["market", "series", "month_start"]
    moves = with_market(
        compute_log_moves(quotes).withColumnRenamed("move", "value"), panels
    )
    value_counts = materialize(moves.groupBy(*keys, "value").count())
    medians = compute_exact_medians(value_counts.filter(col("value").isNotNull()), keys)
    monthly_medians = (
        value_counts.select(keys).distinct().join(medians, keys, "left").fillna(0)
    )
    index_level = base * exp(
        F.sum("median_value").over(cumulative_window(keys[:2], "month_start"))
    )
    return monthly_medians.select(
        *keys,
        col("n_values").alias("n_panels"),
        col("median_value").alias("median_move"),
        index_level.alias("index_value"),
    )
