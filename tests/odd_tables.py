"""Copy the sample tables and add edge cases: nulls, duplicates, boundary values and unusual text.

All added content, including the deliberately corrupted CSV files, is synthetic test data.
"""

import csv
import io
import random
from datetime import date, datetime, time, timedelta
from itertools import count, product

import pyarrow as pa
import pyarrow.parquet as pq

from searchtide.functions.scores import SCORE_COLUMNS
from searchtide.sources.inputs import SCHEMAS

KEYWORDS = ["ana paz", "ANA_PAZ", "Ñandú", 'a,"b"', "x", "ana paz ", "🌊", "two\nlines"]
SEARCH_QUERIES = [
    *KEYWORDS,
    "Paz, ANA!",
    "ana pas",
    "ana  paz",
    "nandu",
    "Ñandú",
    "xy",
    "",
    "k11",
    None,
]
REGION_NAMES = [
    "Norte",
    "norte",
    " Sur ",
    'Isla, "Chica"',
    "",
    "a\r\nb",
    "\\",
    "🌊" * 50,
    None,
]
REGION_CODES = ["ZZ-A", "ZZ-B", "ZZ", "ZZ ", "", "🌊🌊🌊🌊", None]
MONTHS = ["Jul", "Aug", "Aug ", "Sep", "Dec", "Jan", "aug", "2023-08", "", None]
DATE_TEXTS = [
    *(
        "2023-07-31",
        "2023-08-01",
        "2023-08-19",
        "2023-08-20",
        "2023-08-21",
        "2023-05-20",
    ),
    *("2023-8-1", "2023-8-1 ", "2023-02-30", "2023-13-01", "../..", "", None),
]
SCORES = [0, 0, 1, 37, 50, 99, 100, 101, -1, 32767, -32768, None]
RUN_DATES = [date(2023, 8, 28), date(2023, 8, 30), date(2023, 8, 31), date(2023, 9, 1)]
TIMESTAMPS = [
    datetime(2023, 5, 31),
    datetime(2023, 7, 31),
    datetime(2023, 8, 1),
    datetime(2023, 8, 14, 3),
    datetime(2023, 8, 29, 15, 2),
    datetime(2023, 9, 1),
    datetime(2023, 9, 3, 0, 30),
]

WATCHLISTS = [
    (1, KEYWORDS[:3], "ZZ", 396, "today 3-m", 180),
    (2, [None, "x", None, "ana paz", "x"], None, None, None, -1440),
    (3, [], "ZZ", None, "today 1-m", None),
    (4, [None], "AR", 396, "today 3-m ", 1441),
    (5, [*KEYWORDS, "k9", "k10", "k11"], None, 396, "today 1-m", 902),
    (6, ["", "Date", "x"], "nowhere", 1, "today 5-y", -(2**31)),
    (7, ["date", "Ñandú"], "ZZ", 396, "today 1-m", 1440),
]
RETIRED_WATCHLIST_ID = 8
WATCHLIST_IDS = [*(watchlist[0] for watchlist in WATCHLISTS), RETIRED_WATCHLIST_ID]
PLACES = [
    ("ZZ-A", "Norte", None, "ZZ"),
    ("ZZ-B", "Norte", "A", "ZZ"),
    ("ZZ", " Sur ", "A", "ZZ"),
]


def write_edge_case_tables(source_dir, target_dir, seed=0):
    """Copy each input table to ``target_dir``, adding edge cases and randomizing the row order."""
    rng = random.Random(seed)
    edge_case_rows = {
        "watchlists": WATCHLISTS,
        "places": PLACES,
        "searches": _generate_searches(rng),
        "series_extracts": _generate_series_extracts(rng),
        "region_extracts": _generate_region_extracts(rng),
        "date_history": _generate_date_history(rng),
        "region_history": _generate_region_history(rng),
        "date_batches": _batches(rng, _generate_date_row),
        "region_batches": _batches(rng, _generate_region_row),
        "handoff_files": _generate_handoff_files(rng),
        "task_attempts": _generate_task_attempts(rng),
        "watchlist_versions": _generate_watchlist_versions(rng),
    }
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist() + [
            dict(zip(table.column_names, row)) for row in edge_case_rows[name]
        ]
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )


def _inject_edge_case(rng, edge_case, default, probability=0.02):
    return edge_case if rng.random() < probability else default


def _scores(rng):
    return rng.choices(SCORES, k=len(SCORE_COLUMNS))


def _generate_searches(rng):
    offsets = [timedelta(minutes=minutes) for minutes in (-30, 0, 0, 30, 60, 95, 125)]
    delays = [timedelta(days=days) for days in (-1, 0, 0, 0, 1, 3)]
    for search_id in range(-900, 0):
        ts = (
            rng.choice(TIMESTAMPS)
            + rng.choice(offsets)
            + timedelta(microseconds=rng.randint(-1, 1))
        )
        delay = timedelta(rng.randint(29, 33)) if ts.month < 8 else rng.choice(delays)
        row = (
            search_id,
            _inject_edge_case(rng, None, ts),
            ts + delay,
            rng.choice([None, *range(1, 12)]),
            rng.choice(SEARCH_QUERIES),
            rng.choice(["ZZ", "ZZ", "AR", None]),
            rng.choice([*REGION_CODES, "AR-B"]),
            rng.choice(["Villa", "", None]),
            rng.choice([396, 396, 1, None]),
        )
        yield from [row] * rng.choice([1, 1, 1, 3])


def _generate_fetches(rng):
    keywords_by_watchlist = {watchlist[0]: watchlist[1] for watchlist in WATCHLISTS}
    fetch_ids = iter(rng.sample(range(1, 999), 998))
    for watchlist_id, as_of in product(WATCHLIST_IDS, RUN_DATES):
        keywords = {*keywords_by_watchlist.get(watchlist_id, ["x"]), "unlisted"} - {
            None
        }
        for keyword in sorted(keywords):
            for _ in range(_inject_edge_case(rng, 0, rng.randint(1, 2))):
                yield next(fetch_ids), watchlist_id, as_of, keyword


def _generate_series_extracts(rng):
    for fetch in _generate_fetches(rng):
        end_ts = datetime.combine(fetch[2], time())
        score_choices = rng.choice([SCORES, SCORES, SCORES, [0], [None], [50]])
        for age_days in (0, 0.5, 1, 2, 3):
            score = _inject_edge_case(rng, 2**40, rng.choice(score_choices), 0.01)
            is_partial = _inject_edge_case(rng, None, age_days == 0, 0.2)
            row = (*fetch, end_ts - timedelta(age_days), score, is_partial)
            yield from [row] * _inject_edge_case(rng, 0, rng.randint(1, 2), 0.05)


def _generate_region_extracts(rng):
    for fetch, name in product(list(_generate_fetches(rng)), REGION_NAMES):
        for _ in range(
            _inject_edge_case(rng, 0, _inject_edge_case(rng, 2, 1, 0.15), 0.05)
        ):
            code = _inject_edge_case(rng, "ZZ-AA", rng.choice(REGION_CODES), 0.01)
            score = _inject_edge_case(rng, 32768, rng.choice(SCORES), 0.003)
            yield from [(*fetch, name, code, score)] * rng.randint(1, 2)


def _generate_date_history(rng):
    date_texts = [*DATE_TEXTS, "2023-08-01 00:00:00", "2023-08-01\n", "2023-08-01 "]
    for watchlist_id in WATCHLIST_IDS:
        recent_dates = [
            str(date(2023, 8, 20) - timedelta(rng.randrange(45))) for _ in range(70)
        ]
        for date_text in [*rng.choices(date_texts, k=12), *recent_dates]:
            row = (watchlist_id, date_text, 0, 50, *_scores(rng)[2:])
            yield from [row] * rng.randint(1, 2)


def _generate_region_history(rng):
    for watchlist_id, _ in product(WATCHLIST_IDS, range(40)):
        name = _inject_edge_case(rng, "n" * 300, rng.choice(REGION_NAMES))
        row = (
            watchlist_id,
            name,
            rng.choice(REGION_CODES),
            *_scores(rng),
            rng.choice(MONTHS),
        )
        yield from [row] * rng.randint(1, 2)


def _generate_batch_scores(rng):
    return [
        _inject_edge_case(rng, rng.choice([32768, -32769]), score, 0.003)
        for score in _scores(rng)
    ]


def _generate_date_row(rng):
    return _inject_edge_case(
        rng, "2023-08-01 ", rng.choice(DATE_TEXTS)
    ), *_generate_batch_scores(rng)


def _generate_region_row(rng):
    return (
        _inject_edge_case(rng, "n" * 51, rng.choice(REGION_NAMES), 0.01),
        _inject_edge_case(rng, "ZZ-A ", rng.choice(REGION_CODES), 0.01),
        *_generate_batch_scores(rng),
        _inject_edge_case(rng, "m" * 21, rng.choice(MONTHS), 0.01),
    )


def _batches(rng, make_row):
    for batch_id, watchlist_id in product(range(-2, 6), [*WATCHLIST_IDS, 99]):
        for _ in range(rng.randint(1, 7)):
            row = (batch_id, watchlist_id, rng.choice(RUN_DATES), *make_row(rng))
            yield from [row] * rng.choice([1, 1, 2])


def _generate_handoff_files(rng):
    file_ids = count(1)
    corruptions = [
        lambda body: None,
        lambda body: "",
        lambda body: "\n\r\n",
        lambda body: body[: rng.randrange(len(body))],
        lambda body: body + 'a"b\n',
        lambda body: body + '"a"b\n',
        lambda body: body + "\n\n",
        lambda body: "\n" + body.rstrip("\r\n"),
    ]
    watchlists = [
        *(watchlist[:2] for watchlist in WATCHLISTS),
        (RETIRED_WATCHLIST_ID, ["x"]),
    ]
    for (watchlist_id, keywords), kind, _ in product(
        watchlists, ["date", "region"], range(8)
    ):
        body = _generate_csv_body(rng, kind, keywords)
        body = _inject_edge_case(rng, rng.choice(corruptions)(body), body, 0.3)
        yield next(file_ids), watchlist_id, RUN_DATES[0], _inject_edge_case(
            rng, "Date", kind
        ), body


def _generate_csv_body(rng, kind, keywords):
    text_columns = {"date": DATE_TEXTS}
    if kind == "region":
        text_columns = {"geoName": REGION_NAMES, "geoCode": REGION_CODES, "Mes": MONTHS}
    scores = ["0", "37", "37.0", "-0", "0" * 30 + "7", "-32768", None]
    values_by_column = {keyword: scores for keyword in keywords if keyword is not None}
    values_by_column |= {
        **text_columns,
        "": ["0"],
        "isPartial": ["True", "False", None],
    }
    header = rng.sample(list(values_by_column), len(values_by_column))
    header = _inject_edge_case(
        rng, rng.choice([header[1:], header + header[:1]]), header, 0.2
    )

    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    )
    writer.writerow(header)
    for _ in range(rng.randint(0, 4)):
        invalid_value = rng.choice(
            ["<1", "37.5", "37.00", " 7", "7\n", "+7", "32768", "9" * 30, "٣"]
        )
        writer.writerow(
            _inject_edge_case(rng, invalid_value, rng.choice(values_by_column[name]))
            for name in header
        )
    return buffer.getvalue()


def _generate_task_attempts(rng):
    tasks = ["extract_region", "extract_date", "load_region", "load_date", "Load_Date"]
    run_dates = [date(2023, 7, 31), date(2023, 8, 1), date(2023, 9, 5)]
    attempt_ids = count(-5000)
    for watchlist_id, run_date, task in product(WATCHLIST_IDS, run_dates, tasks):
        statuses = rng.choice(
            [["success", "failed"], ["failed"], ["running", "FAILED", None]]
        )
        for _ in range(rng.randint(0, 8)):
            yield (
                next(attempt_ids),
                watchlist_id,
                run_date,
                task,
                rng.randint(4, 7),
                None,
                rng.choice([*TIMESTAMPS, None]),
                rng.choice(statuses),
                rng.choice(["timed out at 100%", "", None]),
            )


def _generate_watchlist_versions(rng):
    days = [date(2022, 12, 31), date(2023, 7, 30), date(2023, 7, 31), date(2023, 8, 19)]
    version_ids = iter(rng.sample(range(-99, 0), 99))
    for watchlist_id, _ in product(WATCHLIST_IDS, range(4)):
        keywords = rng.choices(
            [*KEYWORDS, "k9", "k11", None], k=rng.choice([0, 3, 10, 12])
        )
        yield next(version_ids), watchlist_id, rng.choice([None, *days]), rng.choice(
            days
        ), keywords
