"""Map each query to its DuckDB reference SQL."""

import inspect

from spreadloom.plans import panels, reports, streams
from spreadloom.plans.listing import all_queries

QUERIES = all_queries()
SHARED_REFERENCE_SQL = {
    "save_and_reload_panel": panels.COMPLETE_PANEL_SQL,
    "stream_current_summary": reports.CURRENT_SUMMARY_SQL,
    "stream_snapshot_ingest": streams.SOURCE_SERIES_SQL,
}
# These queries are validated by brute force, held-out accuracy or a round trip instead.
QUERIES_WITHOUT_SQL = {
    "approx_market_percentile",
    "approx_similar_panels",
    "approx_spread_quantiles",
    "approx_store_coverage",
    "baa_nowcast",
    "ewma_volatility",
    "fetch_live_sources",
    "hidden_stress_regimes",
    "ladder_factors",
    "panel_clusters",
    "recession_probability",
    "spread_change_points",
    "spread_forecast",
    "spread_move_attribution",
}


def _get_reference_sql(query_name):
    constant_name = f"{query_name.removeprefix('stream_').upper()}_SQL"
    return SHARED_REFERENCE_SQL.get(query_name) or getattr(
        inspect.getmodule(QUERIES[query_name]), constant_name
    )


REFERENCE_SQL = {
    name: _get_reference_sql(name)
    for name in QUERIES
    if name not in QUERIES_WITHOUT_SQL
}
