"""Helpers for building test tables and comparing results."""

import io
import uuid
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from spreadloom.plans import sql
from spreadloom.sources.inputs import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}
DEFAULT_SNAPSHOT_DATE = date(2025, 6, 30)


def nth_day(day):
    """Return the date for a day number, where day 1 is 1 January 2024."""
    return date(2024, 1, 1) + timedelta(day - 1)


def timestamp_at_hour(hours):
    """Return the timestamp ``hours`` hours after the start of 1 July 2025."""
    return datetime(2025, 7, 1) + timedelta(hours=hours)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples. ``schema`` is a DDL string or an input table name."""
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(", ")]
    columns = list(zip(*rows)) or [[]] * len(fields)
    return pa.table(
        {n: pa.array(c, ARROW_TYPES[t]) for (n, t), c in zip(fields, columns)}
    )


def table(spark, schema, rows):
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def make_snapshot_rows(series, values, panel_id=1, fetched=DEFAULT_SNAPSHOT_DATE):
    """Build observation rows from a dict keyed by date, or from a list that starts on day 1."""
    if not isinstance(values, dict):
        values = {nth_day(day): value for day, value in enumerate(values, start=1)}
    return [
        (panel_id, series, obs_date, value, fetched)
        for obs_date, value in values.items()
    ]


def make_observations(spark, **series):
    """Build the observations of one panel, with one snapshot per named series."""
    rows = [
        row
        for name, values in series.items()
        for row in make_snapshot_rows(name, values)
    ]
    return table(spark, "observations", rows)


def make_csv_text(*values, first_day=1):
    lines = [
        f"{nth_day(day)},{value}\n" for day, value in enumerate(values, start=first_day)
    ]
    return "observation_date,value\n" + "".join(lines)


def make_raw_files(spark, *files):
    """Build a ``snapshot_files`` DataFrame from (source id, file name, content) tuples."""
    return table(
        spark, "snapshot_files", [(*file, timestamp_at_hour(0)) for file in files]
    )


def make_catalog(spark, *entries):
    """Build a ``series_catalog`` DataFrame from (panel id, source id, series) tuples."""
    return table(spark, "series_catalog", [(*entry, 1, "rate") for entry in entries])


def make_response(
    response_id, source_id, hours, body, status=200, run_id=1, error=None
):
    return (
        response_id,
        run_id,
        source_id,
        timestamp_at_hour(hours),
        status,
        error,
        body,
    )


def process_input_batch(job, rows):
    """Write the rows as a new input file, run the job to completion and return its result."""
    input_dir = Path(job.workspace.path("inbox"))
    input_dir.mkdir(parents=True, exist_ok=True)
    rows = make_arrow_table(job.source, rows) if isinstance(rows, list) else rows
    pq.write_table(rows, input_dir / f"{len(list(input_dir.iterdir()))}.parquet")
    job.drain(str(input_dir))
    return job.read()


def get_plan_text(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def get_data_files(df):
    """Return the data files of indexed tables that the query plan would scan."""
    return [file for file in df.inputFiles() if "/rows/slot=" in file]


def collect_sorted_rows(df, *columns):
    """Collect the rows as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_duckdb_query(data_dir, query):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(query).to_arrow_table()


def to_pandas(df):
    return df.toArrow().to_pandas()


def query_reference_panels(data_dir, query):
    """Run a DuckDB query against the CTEs that transform observations into panels."""
    return run_duckdb_query(data_dir, f"{sql.OBSERVATIONS_CTE} {query}").to_pandas()


def query_reference_profiles(data_dir):
    """Return the standardized twelve-month profiles, one row per panel."""
    closes = query_reference_panels(
        data_dir,
        """FROM closes WHERE series = 'IG_OAS' AND date_diff(
            'month', month_start, (SELECT max(snapshot_date) FROM observations)
        ) BETWEEN 1 AND 12""",
    )
    profiles = closes.pivot(
        index="panel_id", columns="month_start", values="close_value"
    )
    profiles = profiles[(profiles.count(axis=1) == 12) & (profiles.nunique(axis=1) > 1)]
    return profiles.sub(profiles.mean(axis=1), axis=0).div(
        profiles.std(axis=1, ddof=0), axis=0
    )


def assert_tables_equal(actual, expected):
    """Assert equal schemas, nulls and values, ignoring row order. Floats match to nine digits."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    exact_cols = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    actual, expected = (
        t.sort_by([(c, "ascending") for c in exact_cols]) for t in (actual, expected)
    )
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"the nulls of {name} differ"
        if name in exact_cols:
            assert actual_col.equals(expected_col), f"{name} differs"
        else:
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-10, err_msg=name
            )


@contextmanager
def settings(spark, changes):
    """Temporarily override session settings within a ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_mounted_session(spark, mount_point, local_dir):
    """Create a session that defaults to ViewFS, with ``local_dir`` mounted at ``mount_point``."""
    session = spark.newSession()
    mount_table = f"mounts{uuid.uuid4().hex}"
    session.conf.set("fs.defaultFS", f"viewfs://{mount_table}/")
    session.conf.set(
        f"fs.viewfs.mounttable.{mount_table}.link.{mount_point}", local_dir.as_uri()
    )
    session.conf.set(f"fs.viewfs.mounttable.{mount_table}.linkFallback", "file:///")
    return session
