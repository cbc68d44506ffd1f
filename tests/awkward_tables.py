"""Small tables of edge-case rows. All data, including the malformed text, is synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from floorsmith.schema import FEEDBACK_COLUMNS, FIXED_CARDINALITIES

HOT_UNIT = "/1/site/AT_cars/left"
ADUNITS = [
    "/1/site/web/home/top",
    "/1/site/app/search/banner",
    "/1/site/BT_jobs/Feed",
    "/1/AA_pets/popup",
    "/1/site/misc/right1",
    "/2/site/AT_cars/left",
    "/1/other",
    "/1/site/at_cars/TOP",
    "1/site/web/home/top",
    "/1/site/AT_cars/left/",
    "/1/a/b/c/d/top",
    "/1",
    "plain",
    " ",
    "//",
    "/1/site/AT_cars/left ",
    "/1/site/AT_cars/top\n",
    '{/1/site/AA_28" wheels, big/img}',
    "/1/site\\old/AT_café/mİd",
    "/1/site/web/AT_café/map",
    "/1/site/web/\U0001f6b2/top",
    "/1/site/web/ｓhop/top",
]
LATER_ADUNITS = ["/3/site/web/forum/top", "/3/site/AT_boats/belly"]
FLOORS = ["0.5", ".5", "0.50", "1", "1e0", "2.0", " 2 ", "+10.", "10.0", "0.75"]

MALFORMED_NUMBERS = [
    None,
    "",
    " ",
    "NaN",
    "Infinity",
    "1,25",
    "87%",
    "1d",
    "0x1p3",
    "1e999",
    "\t1",
    ".",
]
EDGE_CASE_VALUES = {
    "date": [
        None,
        "",
        "27/02/2023",
        "2023-02-30",
        "2023-4-3",
        " 2023-04-10 ",
        "2023-04-03T00",
    ],
    "adunit": [None, ""],
    "day": [*MALFORMED_NUMBERS, "7", "-1", "6.0", "2.5", "Mon", "-0", "3"],
    "hour": [*MALFORMED_NUMBERS, "24", "09", "9.", "1e1", "99999999999", "٩"],
    "upr": [*MALFORMED_NUMBERS, "0", "-0.0", "33"],
    "yield": [*MALFORMED_NUMBERS, "-1.5", "1.5e-05", "0.00015", "900", "0"],
    "fill_rate": [*MALFORMED_NUMBERS, "1.2", "0", "1"],
}

REPORT_FIELDS = [(name, pa.string()) for name in FEEDBACK_COLUMNS]
SCHEMAS = {
    "floor_feedback": REPORT_FIELDS,
    "new_feedback": [*REPORT_FIELDS, ("delivered_at", pa.timestamp("us"))],
    "floor_requests": REPORT_FIELDS[:4],
    "feedback_files": [
        ("file_name", pa.string()),
        ("delivered_at", pa.timestamp("us")),
        ("content", pa.string()),
    ],
    "published_schedules": [
        ("schedule_id", pa.int64()),
        ("adunit", pa.string()),
        ("start_date", pa.date32()),
        ("end_date", pa.date32()),
        ("published_at", pa.timestamp("us")),
        ("floors", pa.list_(pa.list_(pa.float64()))),
    ],
    "feature_vocab": [
        ("feature", pa.string()),
        ("value", pa.string()),
        ("code", pa.int32()),
    ],
    "action_vocab": [("action", pa.int64()), ("upr", pa.float64())],
    "policy_weights": [
        ("action", pa.int64()),
        ("feature", pa.string()),
        ("code", pa.int32()),
        ("weight", pa.float64()),
    ],
    "extra_holidays": [("date", pa.string()), ("holiday", pa.string())],
    "outside_predictions": [
        *REPORT_FIELDS[:4],
        ("action", pa.int64()),
        ("probability", pa.float64()),
    ],
}

HEADER = ",".join(FEEDBACK_COLUMNS)
VALID_LINE = f"2023-05-29,{HOT_UNIT},0,9,0.5,2.0,0.9"
LONG_FIELD = "x," * 20_000
EXPORTS = {
    "empty.csv": "",
    "mark_only.csv": "\ufeff",
    "header_only.csv": HEADER,
    "blank_first_line.csv": f"\n{HEADER}\n{VALID_LINE}\n",
    "plain.csv": f"{HEADER}\n{VALID_LINE}\n{VALID_LINE}\n\n \n{HEADER}\n,,,,,,\n{VALID_LINE},extra",
    "marked.csv": f"\ufeff{HEADER}\r\n{VALID_LINE}\r\n\r\n2023-05-30,a\rb,1,24,1,NaN, 1 \r\n",
    "nested/reordered.csv": "hour,upr,yield,fill_rate,date,adunit,day\n7,2,3,1,2023-06-01,/x/y,3\n",
    "quoted.csv": '"date","adunit","day","hour","upr","yield","fill_rate"\n'
    '"2023-05-30","/a/28"" b, c/é","1","2","1","2",".5"\n'
    '2023-05-30,"""",1,2,1,2,""\n'
    '2023-05-30,"/a\\",1,2,1,2,1\n'
    '2023-05-30,/a/28" b,1,2,1,2,1\n'
    '2023-05-30,"/open,1,2,1,2,1\n'
    '2023-05-30,"/a" ,1,2,1,2,1\n'
    f'2023-05-30,"{LONG_FIELD}",1,2,1,2,1',
    "misquoted_header.csv": f'{HEADER},"note\n{VALID_LINE},x\n',
    "capitals.csv": f"{HEADER.upper()}\n{VALID_LINE}\n",
    "semicolons.csv": f"{HEADER}\n{VALID_LINE}\n".replace(",", ";"),
    "doubled.csv": f"{HEADER},upr\n{VALID_LINE},1\n",
    "doubled_extra.csv": f"{HEADER},note,note,\n{VALID_LINE},a,-Infinity,\n{VALID_LINE},1e999, +7,\n",
    "huge_numbers.csv": f"a,b\n{'9' * 400},{'9' * 400}\n1,1.5\n",
    "named_day.csv": f"{HEADER}\n2023-05-29,{HOT_UNIT},Mon,9,0.5,2.0,0.9\n",
    "short.csv": "date,adunit\n2023-05-29,/a/b\n",
    "extras.csv": f"device,{HEADER},ad requests\nphone,{VALID_LINE},2159\n,{VALID_LINE},0\n",
}

# Action IDs are non-contiguous and not sorted by floor.
ACTIONS = [
    (0, 0.5),
    (1, 2.0),
    (2, 1.0),
    (7, 4.0),
    (300, 10.0),
    (301, 15.0),
    (1 << 40, 0.75),
]
VOCAB = [
    *[
        ("page_type", v, c)
        for c, v in enumerate(["AT_cars", "AT_café", "home", "retired"])
    ],
    ("page_type", "not_available", 9),
    *[
        ("ad_position", v, c)
        for c, v in enumerate(["", "Feed", "left", "not_available", "top"])
    ],
]


def _generate_reports(
    rng: random.Random, count: int, start_date: date, num_days: int, adunits: list[str]
) -> list:
    rows = []
    for _ in range(count):
        day = start_date + timedelta(rng.randrange(num_days))
        adunit = HOT_UNIT if rng.random() < 1 / 3 else rng.choice(adunits)
        floor = rng.choice(FLOORS)
        hour = rng.choice([0, 1, 2, 9, 10, 23])
        fill_rate = (
            0 if adunit == "/1" else round(rng.random() / (1 + float(floor) / 4), 2)
        )
        values = [
            day,
            adunit,
            day.weekday(),
            hour,
            floor,
            rng.randint(1, 4) + float(floor),
            fill_rate,
        ]
        row = list(map(str, values))
        if rng.random() < 0.25:
            col_index = rng.randrange(len(row))
            row[col_index] = rng.choice(EDGE_CASE_VALUES[FEEDBACK_COLUMNS[col_index]])
        rows += [tuple(row)] * rng.choice([1, 1, 1, 1, 2])
    return rows


def _generate_deliveries(rng: random.Random, historical_rows: list) -> list:
    rows = _generate_reports(rng, 700, date(2023, 4, 24), 36, ADUNITS + LATER_ADUNITS)
    restated_rows = [
        (*row[:5], "7.77", row[6]) for row in rng.sample(historical_rows + rows, 120)
    ]
    deliveries = []
    for row in rows + rng.sample(historical_rows, 40) + restated_rows:
        try:
            event_time = datetime.fromisoformat(row[0]) + timedelta(hours=int(row[3]))
        except (TypeError, ValueError, OverflowError):
            event_time = datetime(2023, 5, 15)
        day_end = event_time.replace(hour=0) + timedelta(1)
        boundary = rng.choice(
            [
                event_time,
                event_time + timedelta(3),
                day_end + timedelta(2),
                event_time + timedelta(9),
            ]
        )
        deliveries.append(
            (*row, boundary + timedelta(microseconds=rng.choice([-1, 0, 0, 1])))
        )
    return deliveries


def _generate_schedules(rng: random.Random) -> list:
    def generate_weekly_floors() -> list:
        floor_values = [0.5, 1.0, 2.0, 10.0, 0.5, 1.0, None, math.nan, math.inf]
        days = [
            rng.choices(floor_values, k=rng.choice([24, 24, 0, 3, 26]))
            for _ in range(8)
        ]
        return [
            day if rng.random() > 0.1 else None
            for day in days[: rng.choice([7, 7, 0, 2, 8])]
        ]

    rows = []
    for schedule_id in rng.sample(range(-50, 500), 120):
        start = date(2023, 4, 3) + timedelta(7 * rng.randrange(5))
        end = rng.choice(
            [start + timedelta(6)] * 8 + [date(9999, 12, 31), start - timedelta(1)]
        )
        offset_hours = rng.choice([-5, -5, 0, 9, 9 + 1e-9, 32.5, 47.5, 400])
        published_at = datetime(start.year, start.month, start.day) + timedelta(
            hours=offset_hours
        )
        adunit = HOT_UNIT if rng.random() < 1 / 3 else rng.choice(ADUNITS)
        rows.append(
            (schedule_id, adunit, start, end, published_at, generate_weekly_floors())
        )
    return rows


def _generate_weights(rng: random.Random) -> list:
    terms = [
        (name, code)
        for name, count in FIXED_CARDINALITIES.items()
        for code in range(count)
    ]
    terms += [(feature, code) for feature, value, code in VOCAB if value != "retired"]
    terms += [("page_type", -1), ("page_type", 77), ("Hour", 9), ("intercept", 1)]
    # Use few distinct values to produce many tied scores. Action 7 has no weights; 5 has no floor.
    values = [-0.3, -0.2, -0.1, 0.1, 0.2] * 4 + [math.nan, -math.inf]
    actions = [action for action, _ in ACTIONS if action != 7] + [5]
    return [
        (a, *term, rng.choice(values))
        for a in actions
        for term in terms
        if rng.random() < 0.85
    ]


def _generate_predictions(reports: list) -> list:
    """Generate predictions with duplicates, conflicts, unmatched keys and unknown actions."""
    rng = random.Random(11)
    actions = [action for action, _ in ACTIONS] * 2 + [None, -1, 5]
    probabilities = [1.0, 0.5, 0.25, 0.1] * 2 + [None, math.nan, 0.0, -0.5, 1.5]
    predictions = [
        (*row[:4], rng.choice(actions), rng.choice(probabilities))
        for row in rng.choices(reports, k=len(reports))
    ]
    return predictions + [(*prediction[:5], 0.3) for prediction in predictions[:300]]


def generate_edge_case_rows() -> dict[str, list]:
    """Generate rows for every table, skewed so that one ad unit has about a third of them."""
    rng = random.Random(7)
    historical_rows = _generate_reports(rng, 2000, date(2023, 3, 27), 35, ADUNITS)
    requests = _generate_reports(
        rng, 1500, date(2023, 5, 21), 10, ADUNITS + LATER_ADUNITS
    )
    return {
        "floor_feedback": [
            *historical_rows,
            ("2022-12-25", None, "6", "0", "1", "1", "1"),
        ],
        "new_feedback": _generate_deliveries(rng, historical_rows),
        "floor_requests": [
            *(row[:4] for row in requests),
            ("2023-06-30", HOT_UNIT, "4", "24"),
        ],
        "feedback_files": [
            (name, datetime(2023, 6, 5), text) for name, text in EXPORTS.items()
        ],
        "published_schedules": _generate_schedules(rng),
        "feature_vocab": VOCAB,
        "action_vocab": ACTIONS,
        "policy_weights": _generate_weights(rng),
        "extra_holidays": [
            *[
                ("2023-05-23", name)
                for name in ("Kite Day", "Kite Day", "Été", "", None)
            ],
            (" 2023-05-26 ", None),
            ("2023-05-29", "Attic Fair"),
            ("25/05/2023", "Pier Night"),
            (None, "Moving Feast"),
        ],
        "outside_predictions": _generate_predictions(requests + historical_rows),
    }


def write_table(path: Path, table_name: str, rows: list) -> None:
    """Write rows as a Parquet file with the schema of the named table."""
    schema = pa.schema(SCHEMAS[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(folder: Path, rows_by_table: dict[str, list]) -> str:
    """Write every table to ``folder``. Tables missing from ``rows_by_table`` are written empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(folder)
