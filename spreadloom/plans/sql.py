"""Common table expressions and SQL helpers shared by the DuckDB versions of the queries."""

from __future__ import annotations

from collections.abc import Iterable

from spreadloom.series import (
    CREDIT_SPREADS,
    HEADLINE_METRICS,
    RATING_BUCKETS,
    STANDARD_SERIES,
)


def render_per_series(
    template: str, names: Iterable[str], separator: str = ", "
) -> str:
    """Format a template with each series' ``{name}`` and ``{column}``, and join the results."""
    return separator.join(
        template.format(name=name, column=name.lower()) for name in names
    )


def snap_to_zero(expression: str) -> str:
    """Wrap a SQL expression so that floating-point noise within 1e-9 of zero becomes zero."""
    return f"CASE WHEN abs({expression}) <= 1e-9 THEN 0 ELSE {expression} END"


def zscore(column: str, window_name: str) -> str:
    """Build the SQL expression for a column's z-score over a named window."""
    stddev_expr = f"stddev_pop({column}) OVER {window_name}"
    return f"""CASE WHEN count({column}) OVER {window_name} >= 30 AND {stddev_expr} > 1e-9
        THEN {snap_to_zero(f"{column} - avg({column}) OVER {window_name}")} / {stddev_expr} END"""


def runs(relation: str, keys: str, state_expr: str, extra_aggs: str = "") -> str:
    """Build a gaps-and-islands query for consecutive rows with the same non-null ``state_expr``."""
    return f"""
    SELECT {keys}, state, min(obs_date) AS span_start, max(obs_date) AS last_date,
        coalesce(arg_max_null(next_date, obs_date), max(obs_date)) AS span_end,
        arg_max_null(next_date, obs_date) IS NULL AS is_open, count(*) AS n_rows, {extra_aggs}
    FROM (
        SELECT *, count_if(is_change) OVER (PARTITION BY {keys} ORDER BY obs_date) AS run
        FROM (
            SELECT *, lead(obs_date) OVER w AS next_date,
                state IS DISTINCT FROM lag(state) OVER w AS is_change
            FROM (SELECT *, {state_expr} AS state FROM {relation})
            WINDOW w AS (PARTITION BY {keys} ORDER BY obs_date)))
    WHERE state IS NOT NULL GROUP BY {keys}, state, run"""


STANDARD_SERIES_LIST = render_per_series("'{name}'", STANDARD_SERIES)
RATING_BUCKETS_LIST = render_per_series("'{name}'", RATING_BUCKETS)
CREDIT_SPREADS_LIST = render_per_series("'{name}'", CREDIT_SPREADS)
SERIES_COLUMNS = render_per_series("{column}", STANDARD_SERIES)
IS_SUCCESS = "coalesce(http_status < 400 AND body IS NOT NULL, false)"
IN_RECESSION = "CASE WHEN usrec > 0.5 THEN true END"

# CTEs derived from ``newest`` (long-format rows) and ``held`` (the series in each panel).
_PANEL_CTES = f"""
ranges(range_label, span) AS (VALUES ('1Y', 1), ('3Y', 3), ('5Y', 5), ('20Y', 20)),
labels(series, metric, ord) AS (VALUES
    ('HY_OAS', 'HY OAS', 1), ('IG_OAS', 'IG OAS', 2), ('HY_IG_SPREAD', 'HY – IG', 3),
    ('BAA_10Y_SPREAD', 'Baa – 10y', 4), ('TWOS_TENS', '2s10s', 5), ('AAA_OAS', 'AAA OAS', 6),
    ('AA_OAS', 'AA OAS', 7), ('A_OAS', 'A OAS', 8), ('BBB_OAS', 'BBB OAS', 9)),
legs(spread, series) AS (VALUES
    ('HY_IG_SPREAD', 'HY_OAS'), ('HY_IG_SPREAD', 'IG_OAS'), ('BAA_10Y_SPREAD', 'BAA_YIELD'),
    ('BAA_10Y_SPREAD', 'DGS10'), ('TWOS_TENS', 'DGS10'), ('TWOS_TENS', 'DGS2')),
present AS (
    FROM held UNION ALL
    SELECT panel_id, spread FROM held JOIN legs USING (series) GROUP BY ALL HAVING count(*) = 2),
aligned AS (
    SELECT panel_id, obs_date,
        {render_per_series("max(value) FILTER (series = '{name}') AS {column}", STANDARD_SERIES)}
    FROM newest GROUP BY ALL),
filled AS (
    SELECT panel_id, obs_date,
        {render_per_series("last_value({column} IGNORE NULLS) OVER w AS {column}", STANDARD_SERIES)}
    FROM aligned WINDOW w AS (PARTITION BY panel_id ORDER BY obs_date)),
spreads AS (
    SELECT *, hy_oas - ig_oas AS hy_ig_spread, baa_yield - dgs10 AS baa_10y_spread,
        dgs10 - dgs2 AS twos_tens
    FROM filled),
scored AS (
    SELECT *, {render_per_series(zscore("{column}", "w") + " AS {column}_z90", HEADLINE_METRICS)}
    FROM spreads WINDOW w AS (PARTITION BY panel_id ORDER BY obs_date ROWS 89 PRECEDING)),
dated AS (SELECT *, max(obs_date) OVER (PARTITION BY panel_id) AS as_of_date FROM spreads),
windowed AS (FROM dated JOIN ranges ON obs_date >= as_of_date - to_years(span)),
window_spans AS ({runs("windowed", "panel_id, range_label", IN_RECESSION)}),
cells AS (
    SELECT panel_id, obs_date, as_of_date, usrec, series,
        CASE series {render_per_series("WHEN '{name}' THEN {column}", STANDARD_SERIES, " ")}
            WHEN 'HY_IG_SPREAD' THEN hy_ig_spread WHEN 'BAA_10Y_SPREAD' THEN baa_10y_spread
            ELSE twos_tens END AS value
    FROM dated JOIN present USING (panel_id)),
window_cells AS (FROM cells JOIN ranges ON obs_date >= as_of_date - to_years(span)),
metrics AS (
    SELECT * RENAME (series AS metric) FROM cells
    WHERE series IN ({render_per_series("'{name}'", HEADLINE_METRICS)})),
summary_bps AS (
    SELECT panel_id, metric, ord,
        round_even(arg_max_null(value, obs_date) * 100, 0) + 0 AS current_value,
        round_even(max(value) * 100, 0) + 0 AS high_1y,
        round_even(min(value) * 100, 0) + 0 AS low_1y
    FROM window_cells JOIN labels USING (series) WHERE range_label = '1Y' GROUP BY ALL),
extended_summary AS (
    SELECT panel_id, metric, ord, current_value / 100 AS current_value, high_1y / 100 AS high_1y,
        low_1y / 100 AS low_1y
    FROM summary_bps),
summary AS (FROM extended_summary WHERE ord <= 5),
rungs AS (
    SELECT *, lead(series) OVER w AS worse_bucket, lead(value) OVER w AS worse_value
    FROM (SELECT *, list_position([{RATING_BUCKETS_LIST}], series) AS rung FROM cells)
    WHERE series IN ({RATING_BUCKETS_LIST})
    WINDOW w AS (PARTITION BY panel_id, obs_date ORDER BY rung)),
quotes AS (FROM newest WHERE value IS NOT NULL),
closes AS (
    SELECT panel_id, series, date_trunc('month', obs_date)::DATE AS month_start,
        arg_max(value, obs_date) AS close_value
    FROM quotes GROUP BY ALL),
moves AS (
    SELECT b.*, a.close_value AS previous_close, b.close_value - a.close_value AS step
    FROM closes a JOIN closes b ON a.panel_id = b.panel_id AND a.series = b.series
        AND b.month_start = a.month_start + INTERVAL 1 MONTH)"""


def build_observations_cte(relation: str = "observations") -> str:
    """Return a ``WITH`` clause building panels from a relation with the ``observations`` schema."""
    return f"""WITH RECURSIVE
snapshots AS (
    SELECT DISTINCT panel_id, series, snapshot_date, obs_date,
        CASE WHEN isfinite(value) THEN value END AS value
    FROM {relation} WHERE series IN ({STANDARD_SERIES_LIST})),
newest AS (
    FROM snapshots QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY panel_id, series)),
held AS (SELECT DISTINCT panel_id, series FROM newest),
{_PANEL_CTES}"""


def build_files_cte(
    files_query: str = "SELECT 0 AS store, * FROM snapshot_files",
    panel_key: str = "panel_id",
) -> str:
    """Return a ``WITH`` clause that parses raw files and builds panels separately per ``store``."""
    return rf"""WITH
files AS (
    SELECT *, starts_with(file_name, source_id || '_') AND suffix(file_name, '.csv') AS is_candidate
    FROM ({files_query})),
chosen AS (
    SELECT *, count_if(is_candidate) OVER (PARTITION BY store, source_id) AS n_candidates
    FROM files WHERE is_candidate OR file_name = 'latest.csv'
    QUALIFY row_number() OVER (
        PARTITION BY store, source_id ORDER BY is_candidate DESC, file_name DESC) = 1),
split AS (
    SELECT store, source_id, file_name, generate_subscripts(lines, 1) - 1 AS line_no,
        list_transform(
            regexp_extract_all(unnest(lines) || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM (
        SELECT *, list_filter(
            string_split_regex(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n'),
            lambda line: line <> '') AS lines
        FROM files)),
headers AS (
    SELECT store, source_id, file_name, len(fields) AS n_columns,
        coalesce(list_position(fields, 'DATE'), list_position(fields, 'date'),
            list_position(fields, 'observation_date'), 1) AS date_at,
        CASE date_at WHEN 1 THEN 2 ELSE 1 END AS value_at,
        fields[date_at] AS date_column, fields[value_at] AS value_column
    FROM split WHERE line_no = 0),
parsed AS (
    SELECT store, source_id, file_name, line_no, date_column, value_column,
        nullif(fields[date_at], '') AS date_text, nullif(fields[value_at], '') AS value_text,
        CASE WHEN regexp_full_match(date_text, ' *\d{{4}}-\d\d-\d\d *')
            AND trim(date_text) NOT LIKE '0000%' THEN try_cast(date_text AS DATE) END AS obs_date,
        CASE WHEN regexp_full_match(value_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(value_text AS DOUBLE))
            THEN try_cast(value_text AS DOUBLE) END AS value,
        CASE WHEN obs_date IS NULL THEN 'bad_date'
            WHEN coalesce(trim(value_text, ' '), '') IN ('', '.') THEN 'missing'
            WHEN value IS NULL THEN 'bad_value' ELSE 'ok' END AS verdict
    FROM split JOIN headers USING (store, source_id, file_name)
    WHERE line_no > 0 AND n_columns >= 2),
chosen_lines AS (FROM parsed SEMI JOIN chosen USING (store, source_id, file_name)),
entries AS (
    SELECT store, {panel_key} AS panel_id, series, source_id, ord, kind, file_name
    FROM series_catalog JOIN chosen USING (source_id)
        JOIN headers USING (store, source_id, file_name)
    WHERE series IN ({STANDARD_SERIES_LIST}) AND n_columns >= 2),
loaded AS (
    SELECT panel_id, series, obs_date, value, source_id, ord, kind, file_name
    FROM entries JOIN parsed USING (store, source_id, file_name) WHERE obs_date IS NOT NULL),
rejected AS (
    SELECT DISTINCT panel_id FROM loaded GROUP BY panel_id, series, obs_date HAVING count(*) > 1),
newest AS (FROM loaded ANTI JOIN rejected USING (panel_id)),
held AS (SELECT panel_id, series FROM entries),
{_PANEL_CTES}"""


def build_merged_store_sql(
    stores_query: str = "SELECT 0 AS store", join_condition: str = "true"
) -> str:
    """Return SQL for each store's raw files after upserting its matching successful responses."""
    return f"""
    SELECT store, source_id, file_name, content,
        CASE WHEN fetched_at IS NULL THEN 'kept'
            WHEN bool_or(fetched_at IS NULL) OVER file THEN 'replaced' ELSE 'added' END AS action
    FROM (
        SELECT store, source_id, file_name, content FROM ({stores_query}), snapshot_files
        UNION ALL BY NAME
        SELECT store, source_id, body AS content, fetched_at, response_id,
            unnest([source_id || strftime(fetched_at, '_%Y%m%d.csv'), 'latest.csv']) AS file_name
        FROM ({stores_query}) JOIN fetch_responses ON {join_condition} WHERE {IS_SUCCESS})
    WINDOW file AS (PARTITION BY store, source_id, file_name)
    QUALIFY row_number() OVER (file ORDER BY fetched_at DESC NULLS LAST, response_id DESC) = 1"""


OBSERVATIONS_CTE = build_observations_cte()
FILES_CTE = build_files_cte()

LATEST_UPDATES_CTE = f"""WITH standing AS (
    SELECT panel_id, series, obs_date, update_id, CASE WHEN isfinite(value) THEN value END AS value
    FROM series_updates WHERE obs_date IS NOT NULL AND series IN ({STANDARD_SERIES_LIST})
    QUALIFY NOT withdrawn AND row_number() OVER (
        PARTITION BY panel_id, series, obs_date ORDER BY published_at DESC, update_id DESC) = 1)"""

# Flag rate quotes far from both neighbours as spikes, and forward-fill over them in ``mended``.
SPIKE_FLAGS_CTE = f"""{OBSERVATIONS_CTE},
flanked AS (
    SELECT panel_id, series, obs_date, value, lag(value) OVER w AS previous_value,
        lead(value) OVER w AS next_value
    FROM quotes WHERE series <> 'USREC'
    WINDOW w AS (PARTITION BY panel_id, series ORDER BY obs_date)),
usual AS (
    SELECT panel_id, series, median(abs(value - previous_value)) AS usual_move
    FROM flanked WHERE value <> previous_value GROUP BY ALL),
screened AS (
    SELECT *, coalesce((value - previous_value) * (value - next_value) > 0
        AND least(abs(value - previous_value), abs(value - next_value)) > 10 * usual_move + 1e-9,
        false) AS is_spike
    FROM flanked LEFT JOIN usual USING (panel_id, series)),
mended AS (
    SELECT panel_id, series, obs_date, last_value(if(is_spike, NULL, value) IGNORE NULLS)
        OVER (PARTITION BY panel_id, series ORDER BY obs_date) AS value
    FROM screened)"""
