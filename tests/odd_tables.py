"""Small synthetic input tables containing edge-case rows and malformed text."""

import math
import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq

from spreadloom.series import RATING_BUCKETS, STANDARD_SERIES, get_series_kind
from tests.helpers import (
    make_arrow_table,
    make_csv_text,
    nth_day,
    timestamp_at_hour,
    make_snapshot_rows,
)

PANEL_IDS = [-3, 0, *range(1, 13), 2**53 + 1]
NULL_AND_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
SOURCE_IDS = [
    "A",
    "a",
    "A_1",
    "A.1",
    "%",
    "[x]*",
    "é/..",
    "𝒳",
    "ｚ",
    "SHARED",
    "B",
    "C",
    "D",
    "E",
]
EDGE_CASE_CONTENTS = [
    "",
    "\ufeff",
    "\n\r\n",
    "DATE\n2024-01-01\n",
    "<html>\n<p>Back soon, sorry</p>\n</html>",
    "observation_date,X",
    ",\n2024-01-01,1\n,\n \n",
    '\ufeff\r\n"v ""x"", y","DATE"\r\n"1,000","2024-01-02"\r\n\r\n" 2. "," 2024-01-03 "',
    "date,DATE,DATE\n7,2024-01-01,2024-01-02\n2024-01-05\n",
    "x,observation_date,date\n1,2024-01-01,2024-01-09,extra\n",
    "DATE,X\n2024-01-01,1\n2024-01-02,.\n2024-01-01,1\n2024-01-01,\n",
    "DATE,X\n0000-01-01,1\n2024-02-30,1\n2024-06,1\n20240105,1\n２０２４-01-01,1\n1969-12-31,125e-2\n",
    "DATE,X\n2024-01-01,1\r",
    make_csv_text("NA", "NaN", "inf", "1e999", "1.5d"),
    make_csv_text("0x1A", "+.5", "-0", "1e-999", " . ", "\t1", "e5"),
]


def write_edge_case_tables(output_dir, seed=7):
    rng = random.Random(seed)
    runs = _generate_runs(rng)
    tables = {
        "panels": _generate_panels(rng),
        "observations": _generate_observations(rng),
        "series_updates": _add_duplicates(rng, _updates(rng)),
        "view_requests": _add_duplicates(rng, _generate_requests(rng)),
        "series_catalog": _generate_catalog(rng),
        "snapshot_files": _generate_files(rng),
        "fetch_runs": runs,
        "fetch_responses": _add_duplicates(rng, _generate_responses(rng, len(runs))),
    }
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")


def _add_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _generate_panels(rng):
    sectors = [
        None,
        "",
        "  ",
        "Banks",
        " BANKS ",
        "banks\t",
        "unknown",
        "(all)",
        "Énergie",
    ]
    markets = ["North", "north", "North ", "(all)"]
    families = [None, 1, 1, 2]
    return [
        (panel_id, None, rng.choice(markets), rng.choice(sectors), rng.choice(families))
        for panel_id in [*PANEL_IDS[1:], 99]
    ]


def _generate_observations(rng):
    rows = []
    seasonality = [rng.gauss(0, 0.3) for _ in range(13)]
    for panel_id in PANEL_IDS:
        step_days, count = rng.choice([(1, 420), (3, 260), (7, 200), (30, 300)])
        end_date = rng.choice(
            [date(2024, 2, 29), date(2025, 2, 28), *[date(2025, 6, 28)] * 4]
        )
        dates = [end_date - timedelta(step_days * offset) for offset in range(count)]
        for series in [*STANDARD_SERIES, "ig_oas", "HY_OAS "]:
            if rng.random() < 0.85:
                values = _generate_values(rng, series, dates, seasonality)
                rows += _generate_snapshots(rng, panel_id, series, values)
    rows += make_snapshot_rows("IG_OAS", {date(1969, 12, 27): -0.0}, panel_id=50)
    rows += make_snapshot_rows("CCC_OAS", [1.0, 2.0], panel_id=51)
    rows += make_snapshot_rows("AAA_OAS", [0.5000005], 52) + make_snapshot_rows(
        "AA_OAS", [0.5], 52
    )
    rows += make_snapshot_rows(
        "IG_OAS", [n / 100 for n in range(130)], 53
    ) + make_snapshot_rows("HY_OAS", [4] * 99, 53)
    return _add_duplicates(rng, rows)


def _generate_values(rng, series, dates, seasonality):
    level = rng.uniform(0.2, 3)
    pattern = rng.choice(["null", "flat", "ended", "late", "holed", *["usual"] * 6])
    dates_by_pattern = {
        "ended": dates[60:],
        "late": dates[:45],
        "holed": dates[:20] + dates[120:],
    }
    values = {}
    for obs_date in dates_by_pattern.get(pattern, dates):
        if pattern == "null" or rng.random() < 0.05:
            values[obs_date] = rng.choice(NULL_AND_NON_FINITE_VALUES)
        elif series == "USREC":
            values[obs_date] = [0, 0, 1, 0.5, 0.51][obs_date.month % 5]
        elif pattern == "flat":
            values[obs_date] = 0.1
        else:
            noise = 500 * (rng.random() < 0.002) + rng.gauss(0, 0.2)
            values[obs_date] = round(level + seasonality[obs_date.month] + noise, 2)
    return values


def _generate_snapshots(rng, panel_id, series, values):
    fetch_dates = [
        date(2025, 4, 1),
        date(2025, 5, 31),
        date(2025, 6, 1),
        date(2025, 6, 30),
    ]
    rows = []
    for fetch_date in rng.sample(fetch_dates, rng.randint(1, 4)):
        scale = 100 if rng.random() < 0.05 else 1
        snapshot = {
            obs_date: value and value * scale + (rng.random() < 0.01)
            for obs_date, value in values.items()
            if rng.random() < 0.97
        }
        rows += make_snapshot_rows(series, snapshot, panel_id, fetch_date)
    return rows


def _updates(rng):
    """Generate updates around 9 March 2025, when DST skips 02:00-03:00 in New York."""
    rows = []
    for update_id in rng.sample(range(10**6), 2500):
        series = rng.choice(
            ["IG_OAS", "HY_OAS"] * 4 + [*RATING_BUCKETS, "USREC", "ig_oas"]
        )
        span_days = 200 if series in ("IG_OAS", "HY_OAS") else 12
        obs_date = date(2025, 7, 5) - timedelta(rng.randrange(span_days))
        published_at = datetime(2025, 3, 9, 2, 30) + timedelta(
            days=4 * rng.randint(-2, 30), microseconds=rng.choice([0, 0, 1, 500_000])
        )
        delay = timedelta(seconds=rng.choice([-2.5, -1, 3600, 3600.000001, 400_000]))
        is_missing = rng.random() < 0.1
        value = (
            rng.choice(NULL_AND_NON_FINITE_VALUES)
            if is_missing
            else round(rng.gauss(2, 1), 2)
        )
        rows.append(
            (
                update_id,
                rng.choice([1, 1, 1, 2, 77]),
                series,
                obs_date if rng.random() < 0.97 else None,
                value,
                rng.random() < 0.1,
                published_at + timedelta(days=5 * (series == "ig_oas")),
                published_at + delay,
            )
        )
    return rows


def _generate_requests(rng):
    buckets = [
        None,
        [],
        ["AAA_OAS", "AAA_OAS", None],
        ["BBB_OAS", "IG_OAS", "a_oas"],
        [None],
    ]
    return [
        (
            request_id,
            rng.choice([*PANEL_IDS, 1, 1, 50, 51, 99, None]),
            datetime(2025, 7, 3, 23, 59)
            - timedelta(rng.choice([0, 5, 5, 400, 3000, 30000])),
            rng.choice([None, "1Y", "3Y", "5Y", "20Y", "5y", ""]),
            rng.choice([None, "Percent", "bps", "bps", "BPS"]),
            rng.choice(buckets),
            rng.choice([None, True, False]),
            rng.choice([None, True, False]),
        )
        for request_id in range(150)
    ]


def _generate_catalog(rng):
    return [
        (
            panel_id,
            rng.choice([*SOURCE_IDS, "SHARED", "NO_FILES"]),
            name,
            position,
            get_series_kind(name),
        )
        for panel_id in range(100, 130)
        for position, name in enumerate([*STANDARD_SERIES, "CCC_OAS"], start=1)
        if rng.random() < (0.7 if position <= 2 else 0.15)
    ]


def _generate_file_content(rng):
    if rng.random() < 0.35:
        return rng.choice(EDGE_CASE_CONTENTS)
    values = [round(rng.gauss(2, 0.5), 2) for _ in range(rng.choice([3, 100]))]
    return make_csv_text(*values, first_day=rng.randint(1, 30))


def _generate_files(rng):
    rows = [
        (f"ODD{n}", "latest.csv", text, timestamp_at_hour(0))
        for n, text in enumerate(EDGE_CASE_CONTENTS)
    ]
    for source in SOURCE_IDS:
        names = [f"{source}_{nth_day(n):%Y%m%d}.csv" for n in range(1, 6)] + [
            f"{source}_20250701.csv"
        ]
        names += [
            "latest.csv",
            "notes.csv",
            f"{source}_.csv",
            f"{source}_9.CSV",
            "A_1_2.csv",
        ]
        content = _generate_file_content(rng)
        for name in sorted(set(rng.sample(names, rng.randint(1, len(names))))):
            content = content if rng.random() < 0.5 else _generate_file_content(rng)
            rows.append(
                (source, name, content, timestamp_at_hour(rng.randint(-99, 99)))
            )
    rows.append(("B", "B_backup.csv", make_csv_text(1, 2), timestamp_at_hour(0)))
    rows.append(("", "_1.csv", "a,b", timestamp_at_hour(0)))
    return rows


def _generate_runs(rng):
    source_lists = [
        "ALL",
        "ALL",
        None,
        "all",
        " ALL",
        "",
        " A ,,a,A, NEW",
        "\u00a0B\u3000,\tC\n,\u200bD",
    ]
    return [
        (
            run_id,
            rng.randint(100, 131),
            timestamp_at_hour(rng.choice([1, 23, 30])),
            rng.choice(source_lists),
        )
        for run_id in range(40)
    ]


def _generate_responses(rng, n_runs):
    timestamps = [timestamp_at_hour(hours) for hours in (1, 1, 1.001, 1.5, 23.9999, 24)]
    return [
        (
            response_id,
            rng.randrange(n_runs + 2),
            rng.choice([*SOURCE_IDS, "NEW"]),
            rng.choice([*timestamps, datetime(2025, 3, 9, 2, 30)]),
            rng.choice([200, 200, 200, 399, 400, 500, None]),
            rng.choice([None, "timed out"]),
            _generate_file_content(rng) if rng.random() < 0.85 else None,
        )
        for response_id in rng.sample(range(10**6), 300)
    ]
