"""Builders for test input tables. All data is synthetic, and malformed values are intentional."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from footfall.sources.tables import SCHEMAS

NOON = datetime(2024, 3, 1, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Omitted fields default to null."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def write_tables(data_dir: Path, **rows_by_table: list) -> str:
    """Write every input table to `data_dir` as Parquet. Tables not in `rows_by_table` are empty."""
    for table_name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(table_name, []), schema),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after noon on 1 March 2024."""
    return NOON + timedelta(seconds=seconds)


def make_action(session: str | None, seconds: int, **columns: object) -> dict:
    """Build an action row `seconds` after noon, with `action_date` defaulting to the event date."""
    event_time = at(seconds)
    defaults = {
        "action_date": str(event_time.date()),
        "session_id": session,
        "action_time": str(event_time),
    }
    return {**defaults, **columns}


def make_page_views(session: str, *page_ids: int) -> list[dict]:
    """Build a page view action for each of `page_ids`, one second apart."""
    return [
        make_action(session, n, page_id=page_id) for n, page_id in enumerate(page_ids)
    ]


def task(task_id: int, task_type: str | None, **parameters: object) -> dict:
    """Build a task row with each parameter serialized as a single-element JSON array."""
    params_json = json.dumps({key: [value] for key, value in parameters.items()})
    return {"task_id": task_id, "task_type": task_type, "task_param": params_json}


def message(
    message_id: int,
    arrival_seconds: float,
    user: int,
    ad: int,
    delay: float = 0,
    place: str = "North Port",
) -> tuple:
    """Build an ad click message that arrives `arrival_seconds` after noon.

    Its event time is `delay` seconds before its arrival time.
    """
    event_time_ms = round(
        at(arrival_seconds - delay).replace(tzinfo=UTC).timestamp() * 1000
    )
    return message_id, at(arrival_seconds), f"{event_time_ms} {place} {user} {ad}"


BAD_TIMES = [
    None,
    "",
    "0000-00-00 00:00:00",
    "2024-02-30 10:00:00",
    "2024-03-01 24:00:00",
    "2024-03-01 10:60:00",
    "2024-03-01 23:59:60",
    "2024-03-01T10:00:00",
    "2024-03-01 10:00",
    "2024-3-1 10:00:00",
    "2024-03-01 10:0:00",
    " 2024-03-01 1:00:00",
    "2024-03-01 10:00:00\n",
    "2024-03-01 1:00:00Z",
    "2024-03-01 10:00:00.0",
    "２０２４-03-01 10:00:00",
]
BAD_LINES = [
    None,
    "",
    "1709294400000 North Port 1",
    "1709294400000\tNorth\tPort\t1\t2",
    " 1709294400000 North Port 1 2",
    "1709294400000  Port 1 2",
    "17092944000001 North Port 1 2",
    "1709294400000 North Port -1 2",
    "1709294400000 North Port 1 2x",
    "1709294400000 North Port 1 2\n",
    "1709294400000 North Port 1234567890123456789 2",
]


def make_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate random rows for all tables. Low cardinality makes ties and edge cases common."""
    rng = random.Random(seed)
    users = [
        (
            user_id,
            f"user{user_id}",
            None,
            rng.choice([None, -1, 0, 18, 19, 30, 45, 1990]),
            rng.choice([None, "", "cook", "nurse", "student nurse"]),
            rng.choice([None, "Port", "port", "Hill"]),
            rng.choice([None, "male", "female", "female", "male,female"]),
        )
        for user_id in range(25)
    ]
    statuses = [
        "0",
        '"0"',
        "1",
        "1",
        "2",
        "null",
        "0.0",
        "false",
        '{"a": [1, 2]}',
        '" 0"',
    ]
    invalid_payloads = [
        None,
        "",
        '{"product_status": 0',
        '{"old": {"product_status": 0}}',
        "[0]",
    ]
    payloads = [
        f'{{"product_status": {status}}}' for status in statuses
    ] + invalid_payloads
    products = [
        (n, None if n % 7 == 0 else f"item {n}", payloads[n % len(payloads)])
        for n in range(27)
    ]
    areas = ["华北", "华北", "华南", "西北", "东北", "华北 ", None, None]
    return {
        "user_visit_action": _make_edge_case_actions(rng),
        "user_info": users + users[:4],
        "product_info": products + products[:4],
        "city_info": [
            (n, rng.choice(["x", "x", "港", None]), areas[n % 8]) for n in range(12)
        ],
        "analysis_task": _make_edge_case_tasks(),
        "ad_click_log": _make_edge_case_messages(rng),
        "ad_blacklist": [(3,), (3,), (4,), (900,)],
        "ad_blacklist_edit": _make_edge_case_edits(rng),
        "ad_click_carryover": [
            ("2024-03-01", 5, 1, 48),
            ("2024-03-01", 5, 1, 48),
            ("2024-03-02", 6, 2, 150),
            ("2024-02-24", 7, 1, 500),
            ("2024-03-01", 8, 1, 0),
            ("2024-02-25", 8, 1, 0),
            ("2024/3/1", 9, 1, 99),
            ("", 9, 1, 99),
            ("x" * 400, 9, 1, 99),
        ],
    }


def _make_edge_case_actions(rng: random.Random) -> list[dict]:
    def value_or_null(probability: float, value: object) -> object:
        return value if rng.random() < probability else None

    def make_id_csv(upper_bound: int) -> str:
        ids = [str(rng.randrange(upper_bound)) for _ in range(rng.randrange(5))]
        return ",".join(
            ids + rng.sample(["", " 2 ", "null", "-1", "7.0", "003", "\t1"], 1)
        )

    keywords = ["", "tea", "Tea", " tea", "a,b", "茶", "𝒕"]
    edge_case_dates = [
        None,
        "",
        "20240302",
        "2024-03-05",
        "3/1=%",
        "2024-0301",
        "x" * 400,
    ]
    gaps = [
        0,
        0,
        0,
        1,
        1,
        2,
        3,
        29,
        30,
        31,
        60,
        450,
        899,
        900,
        1799,
        1800,
        1801,
        3600,
        86400,
    ]
    rows = []
    for session_idx, num_actions in enumerate(
        [1200, *[rng.randint(1, 25) for _ in range(150)]]
    ):
        offset_seconds = rng.randrange(9) * 86400 + rng.choice([0, 1, 3600, 43190])
        user_id = rng.randrange(30)
        offset_seconds = 0 if session_idx == 0 else offset_seconds
        for _ in range(num_actions):
            offset_seconds += rng.choice(
                gaps[:-1] if session_idx == 0 else gaps[: rng.choice([7, 19])]
            )
            user_id = rng.randrange(40) if rng.random() < 0.005 else user_id
            row = make_action(
                value_or_null(0.98, f"s{session_idx}"),
                offset_seconds,
                user_id=value_or_null(0.9, user_id),
                page_id=value_or_null(
                    0.95, rng.choice([0, 1, 1, 2, 2, 3, 3, 3, 4, 5, 11])
                ),
                search_keyword=value_or_null(0.3, rng.choice(keywords)),
                click_category_id=value_or_null(0.5, rng.randrange(14)),
                click_product_id=value_or_null(0.5, rng.randrange(30)),
                order_category_ids=value_or_null(0.15, make_id_csv(8)),
                order_product_ids=value_or_null(0.15, make_id_csv(4)),
                pay_category_ids=value_or_null(0.1, make_id_csv(16)),
                pay_product_ids=value_or_null(0.1, make_id_csv(4)),
                city_id=value_or_null(0.95, rng.randrange(14)),
            )
            row["action_time"] = row["action_time"].replace(
                " 0", rng.choice([" ", " 0"])
            )
            if rng.random() < 0.03:
                row["action_time"] = rng.choice([*BAD_TIMES, "1969-12-31 23:59:59"])
            if rng.random() < 0.06:
                row["action_date"] = rng.choice(edge_case_dates)
            rows += [row] * rng.choice([1] * 12 + [2, 7])
    rng.shuffle(rows)
    return rows


def _make_edge_case_tasks() -> list[dict]:
    date_range = {"startDate": "2024-03-02", "endDate": "2024-03-08"}
    return [
        task(1, "session", startAge="ten", endAge="40"),
        task(2, "session", **date_range, startAge=0, endAge="45", sex="male,female"),
        task(3, "session", keywords="tea,,茶", categoryIds="1, 2,x", endAge="5"),
        task(4, "session", professionals="nurse,", cities="Port", endDate="2024-03-05"),
        task(5, "session", categoryIds="none"),
        task(6, "page", targetPageFlow="1,x"),
        task(7, "page", **date_range, targetPageFlow="1,2,3,4"),
        task(8, "page", targetPageFlow="3,3,3,2,3"),
        task(9, "page", **date_range, targetPageFlow="404,1,2"),
        task(10, "product", startDate="2024-03-05"),
        task(11, "product", startDate="2024-03-06", endDate="2024-03-01"),
        task(12, None),
        task(13, "Session"),
        {
            "task_id": 14,
            "task_type": "product",
            "task_param": '{"startDate": "2024-03-01"}',
        },
        {"task_id": 15, "task_type": "product", "task_param": '{"sex": null}'},
        {"task_id": 16, "task_type": "product", "task_param": "{} and more"},
        {
            "task_id": 5_000_000_000,
            "task_type": "session",
            "task_param": '{"sex": [], "cities": [""]}',
        },
    ]


def _make_edge_case_edits(rng: random.Random) -> list[tuple]:
    edit_types = ["added", "removed"] * 8 + [None, "", "Added", " removed"]
    offset_seconds = [-3600, 0, 0, 4.999, 5, 5.001, 60, 899, 900, 2000]
    return [
        (
            edit_id,
            at(rng.randrange(-1, 11) * 86400 + rng.choice(offset_seconds)),
            rng.choice([1, 1, 3, rng.randrange(12)]),
            rng.choice(edit_types),
        )
        for edit_id in range(300)
    ]


def _make_edge_case_messages(rng: random.Random) -> list[tuple]:
    delays = [0] * 10 + [0.001, 0.999, 59.999, 60, 3600, 3600.001, 86400, -5, -200_000]
    locations = ["North Port", "North Hill_Side", "north Port", "南 港"]
    rows = []
    for day in range(10):
        arrival_seconds = day * 86400.0 - 2
        for _ in range(420 if day < 2 else 60):
            arrival_seconds += rng.choice([0, 0, 0.001, 0.5, 1, 1, 2, 5, 10, 60])
            user_id, ad_id = (
                (1, 1) if rng.random() < 0.4 else (rng.randrange(28), rng.randrange(5))
            )
            rows.append(
                message(
                    0,
                    arrival_seconds,
                    user_id,
                    ad_id,
                    rng.choice(delays),
                    rng.choice(locations),
                )[1:]
            )
            arrival_time, line = rows[-1]
            if rng.random() < 0.1:
                extra_line = rng.choice(
                    [line, f"{line} extra", *rng.sample(BAD_LINES, 2)]
                )
                rows.append((arrival_time, extra_line))
    rows.append((at(0), "1709294400 North Port 007 01"))
    message_ids = rng.sample(range(len(rows)), len(rows))
    return [(message_id, *row) for message_id, row in zip(message_ids, rows)]
