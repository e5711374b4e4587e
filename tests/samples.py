"""Small sample tables covering edge cases and malformed rows.

All people, senders and messages, including the corrupted ones, are synthetic test data.
"""

import datetime
import json
import math
import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark import schemas
from tidemark.learning.boosting import TreeSettings
from tidemark.plans.inputs import SCORING_TOPIC, TEST_TOPIC
from tidemark.sources.census_csv import HEADER

SMALL_TREE_SETTINGS = TreeSettings(rounds=3, max_depth=3)

START = datetime.datetime(2025, 3, 29, 8, 0)
TIME = "2025-03-29T08:00:00.000Z"

_rng = random.Random(11)


def make_person(**overrides) -> dict:
    """Return a complete census record with fixed defaults, applying any field overrides."""
    defaults = (
        39,
        "Company",
        77000.0,
        "School",
        9.0,
        "Single",
        "Clerk",
        "Head",
        "A",
        "F",
        0.0,
        0.0,
        40.0,
        "Land",
        "low",
    )
    return dict(zip(schemas.FIELDS, defaults)) | overrides


def make_random_person(rng: random.Random = _rng) -> dict:
    """Return a random complete record, labeled "high" for married graduates or a capital gain, with 3% label noise."""
    record = make_person(
        age=rng.randint(18, 70),
        workclass=rng.choice(["Company", " Company", "State", "?"]),
        education=rng.choice(["School", "Trade", "Degree", "Degree"]),
        education_num=float(rng.randint(5, 16)),
        marital_status=rng.choice(["Single", "Wedded"]),
        occupation=rng.choice(["Clerk", " Café-keeper", "Smith"]),
        sex=rng.choice(["F", "M"]),
        capital_gain=float(rng.randint(2000, 9000)) if rng.random() < 0.1 else 0.0,
        capital_loss=rng.choice([0.0, 0.0, 0.0, -1.0, 500.0, 1900.0]),
        hours_per_week=rng.randint(40, 120) / 2,
    )
    is_high_income = record["capital_gain"] > 0 or (
        record["education"],
        record["marital_status"],
    ) == ("Degree", "Wedded")
    return record | {
        "label": "high" if is_high_income != (rng.random() < 0.03) else "low"
    }


def to_json_body(record: dict, **json_options) -> str:
    """Serialize a record as a JSON message body."""
    payload = {schemas.wire_name(name): value for name, value in record.items()}
    return json.dumps(
        payload, **{"separators": (",", ":"), "ensure_ascii": False, **json_options}
    )


def envelope(action: str, time: datetime.datetime | str = TIME) -> str:
    timestamp = (
        time if isinstance(time, str) else time.isoformat(timespec="milliseconds") + "Z"
    )
    return f'{{"action":{action},"time":"{timestamp}"}}'


def to_csv_line(record: dict) -> str:
    return ", ".join("" if value is None else str(value) for value in record.values())


def minutes_after_start(minutes: float) -> datetime.datetime:
    return START + datetime.timedelta(minutes=minutes)


def make_log_row(offset: int, value: str | bytes | None, **overrides) -> dict:
    data = value.encode() if isinstance(value, str) else value
    return (
        dict(
            zip(
                schemas.LOG.names, (b"census", data, SCORING_TOPIC, 0, offset, START, 0)
            )
        )
        | overrides
    )


def make_post(post_id: int, message: str | None, **overrides) -> dict:
    return (
        dict(
            zip(schemas.POSTS.names, (post_id, START, SCORING_TOPIC, "census", message))
        )
        | overrides
    )


def make_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schemas.TABLES[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), schemas.TABLES[table_name]
    )


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), output_dir / f"{table_name}.parquet"
        )
    return str(output_dir)


VALID_JSON = [
    *(
        "5",
        "-0",
        "1E+2",
        "1e999",
        "9" * 45,
        "0." + "0" * 45 + "1",
        "true",
        "null",
        '""',
        '"a b"',
        '"é😀\x7f"',
    ),
    *(
        "[]",
        "{}",
        '{"":1}',
        ' {"a" : [1, 2, {"b\\" c": " x "}]}\r\n',
        "\x0b1\x0c",
        '"\\\\"',
        '"<b>&\'/"',
    ),
    json.dumps({"text": "long " * 12_000}),
]
INVALID_JSON = [
    *(
        "'x'",
        "{a:1}",
        "NaN",
        "Infinity",
        "-Infinity",
        "01",
        "1.",
        ".5",
        "+1",
        "1e",
        "-",
        "0x10",
        "tru",
        "TRUE",
    ),
    *(
        "[1,]",
        '{"a":1,}',
        "1 2",
        "1,2",
        "{} x",
        "{}{}",
        "{}]",
        "1],[2",
        '{"a":1',
        '"a',
        '"tab\there"',
        '"\\x"',
    ),
    *("/*c*/1", "\xa01", "\ufeff1", "[1\x0b]", "plain words"),
]
# Valid JSON that Spark's parser rejects.
BEYOND_PARSER_LIMITS = [
    "[" * 5000 + "]" * 5000,
    '{"a":' * 1500 + "1" + "}" * 1500,
    "7" * 2000,
    to_json_body({"n" * 55_000: 1}),
]
INVALID_TIMESTAMPS = [
    *(
        "",
        "yesterday",
        "2025-03-29",
        "2025-03-29T08:00:00Z",
        "2025-03-29T08:00:00.25Z",
        "2025-03-29T08:00:00.250123Z",
    ),
    *(
        "2025-02-29T08:00:00.000Z",
        "2025-13-01T08:00:00.000Z",
        "2025-03-29T24:00:00.000Z",
        "2025-03-29T23:59:60.000Z",
    ),
    *(
        "2025-03-29 08:00:00.000Z",
        "2025-03-29T08:00:00.000+00:00",
        "2025-03-29T08:00:00.000z",
        " " + TIME,
    ),
    *(
        TIME + "\\n",
        "0000-01-01T00:00:00.000Z",
        "２025-03-29T08:00:00.000Z",
        "2025-03-29T08:00:00.1234567Z",
    ),
]
EDGE_CASE_RECORDS = [
    *(make_person(age=age) for age in (None, "39", 39.0, 39.5, -1, 2**31, True, [39])),
    *(
        make_person(workclass=text)
        for text in (
            None,
            "",
            " ",
            7,
            "\tCompany\n",
            "Company ",
            "company",
            "\xa0Company",
        )
    ),
    *(make_person(label=text) for text in (None, "High", " high", "high.", 1)),
    *(make_person(capital_loss=loss) for loss in (-0.0, 7.0)),
    make_person(fnlwgt="heavy", native_country=None),
    make_person(occupation="Cafe\u0301-keeper", race='B "b" \\'),
    make_person(capital_gain=1e22),
    make_person(occupation="Pilot"),
]
_VALID_BODY = to_json_body(make_person())
EDGE_CASE_VALUES = [
    None,
    "",
    " ",
    _VALID_BODY,
    envelope(_VALID_BODY)[:-9],
    envelope(_VALID_BODY) + " x",
    envelope(_VALID_BODY) * 2,
    f"\x0b{envelope(_VALID_BODY)}\r\n",
    f"[{envelope(_VALID_BODY)}]",
    f'{{"time":"{TIME}","more":[1],"action":{_VALID_BODY}}}',
    f'{{"action":{_VALID_BODY},"more":1,"time":"{TIME}"}}',
    f'{{"action":{_VALID_BODY}}}',
    f'{{"time":"{TIME}"}}',
    f'{{"Action":{_VALID_BODY},"Time":"{TIME}"}}',
    *(
        f'{{"action":{_VALID_BODY},"time": {time}}}'
        for time in ("null", "1743235200000", "true", '{"b": [1], "a": " "}')
    ),
    envelope(to_json_body(make_person(), sort_keys=True)),
    envelope(
        to_json_body(make_person(occupation="Café-keeper"), indent=1, ensure_ascii=True)
    ),
    envelope(json.dumps(make_person())),
    envelope(_VALID_BODY.replace("40.0", "4e1")),
    envelope(_VALID_BODY.replace("40.0", "040")),
    envelope(envelope(_VALID_BODY, minutes_after_start(-1))),
    envelope(
        envelope(envelope("[1]", minutes_after_start(-2)), minutes_after_start(-1))
    ),
    envelope(envelope(_VALID_BODY, "yesterday")),
    *(
        envelope(_VALID_BODY, time)
        for time in (
            minutes_after_start(4),
            "2025-03-29T08:03:59.999Z",
            "1969-12-31T23:59:59.999Z",
        )
    ),
    *(
        envelope(_VALID_BODY, time)
        for time in ("1582-10-10T00:00:00.000Z", *INVALID_TIMESTAMPS)
    ),
    *(envelope(to_json_body(record)) for record in EDGE_CASE_RECORDS),
    *VALID_JSON,
    *INVALID_JSON,
    *map(envelope, (*VALID_JSON, *INVALID_JSON)),
]


def _make_census_records() -> list[dict]:
    edge_cases = [
        *(
            make_person(hours_per_week=hours)
            for hours in (None, math.nan, math.inf, -math.inf, -5.0)
        ),
        *(make_person(sex=text) for text in (None, "", " \t", "\r\nF\x0b")),
        *(
            make_person(label=text)
            for text in (None, "", "High", "high.", "\xa0low", "\tlow ", "Ａ", "😀")
        ),
        # Values tied on frequency that sort differently in code point, alphabetical and UTF-16 order.
        *(
            make_person(relationship=text)
            for text in ("Zed", "aunt", "Ａ", "😀", 'Quo"te\\')
        ),
        make_person(age=None),
        make_person(capital_loss=-0.0, fnlwgt=None, native_country="far " * 500),
        make_person(),
        make_person(),
    ]
    records = [*(make_random_person() for _ in range(600)), *edge_cases]
    ids = [-(2**63), 2**63 - 1, *range(-6, 3 * len(records), 3)]
    return [
        {"record_id": record_id, **record} for record_id, record in zip(ids, records)
    ]


def _make_census_lines() -> list[dict]:
    valid_line = to_csv_line(make_person())
    edge_cases = [
        *(
            "",
            " \r",
            "short, line",
            "," * 14,
            "," * 30_000,
            HEADER,
            valid_line,
            valid_line,
            valid_line + ",",
            valid_line + "\r",
        ),
        *(
            to_csv_line(make_person(age=age))
            for age in (
                None,
                "+7",
                "007",
                "39.0",
                2**31,
                -(2**31),
                "old",
                "#39",
                "３９",
            )
        ),
        *(
            to_csv_line(make_person(fnlwgt=number))
            for number in ("1e3", ".5", "5.", "NaN", "1 000", "-0", "5d", "9" * 30)
        ),
        *(
            to_csv_line(make_person(race=text))
            for text in ('"A', '"A,B"', "A\\", "A\rB", "A\x00B", "\xa0A", "null", "😀")
        ),
        to_csv_line(make_person(capital_gain="much", hours_per_week="many")),
        to_csv_line(make_person(native_country="far " * 5000, label="High")),
    ]
    files = {
        1: [HEADER, *(to_csv_line(make_random_person()) for _ in range(300))],
        2: [HEADER + "\r", *edge_cases],
        3: [HEADER],
        5: [
            valid_line,
            to_csv_line(
                make_person(age=2**40, fnlwgt=2**63, education_num=9, label=None)
            ),
        ],
    }
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def _make_log_records() -> list[dict]:
    keys = [b"census"] * 4 + [None, b"", b" census", b"Census", "clé".encode()]
    rows = [
        make_log_row(2 * i, value, msg_key=_rng.choice(keys))
        for i, value in enumerate(EDGE_CASE_VALUES)
    ]
    for i in range(320):
        log_time = minutes_after_start(24 * 60 * (i // 80) + _rng.uniform(0, 40))
        lag = datetime.timedelta(minutes=_rng.choice([-1, 0, 0, 0, 1, 2, 9, 30, 2000]))
        record = make_random_person() | ({"occupation": "Pilot"} if i % 17 == 0 else {})
        routing_fields = {
            "topic": _rng.choice([SCORING_TOPIC] * 6 + [TEST_TOPIC, "unlisted"]),
            "partition_no": i % 3,
            "msg_key": _rng.choice(keys),
        }
        rows.append(
            make_log_row(
                2**53 + i,
                envelope(to_json_body(record), log_time - lag),
                log_time=log_time,
                **routing_fields,
            )
        )
    rows.append(
        make_log_row(
            2**62,
            envelope(to_json_body(make_person(race="New")), minutes_after_start(4330)),
            log_time=minutes_after_start(4330),
        )
    )
    retries = [
        row
        | {
            "log_offset": row["log_offset"] + 10**6,
            "log_time": row["log_time"] + datetime.timedelta(minutes=delay),
        }
        for row, delay in zip(rows[::20], [0, 1, 9, 1500] * 10)
    ]
    # Redeliveries of a single record make up a third of the log.
    return [
        *rows,
        *retries,
        *rows[::9],
        *[make_log_row(1, envelope(_VALID_BODY))] * 300,
    ]


def _make_message_posts() -> list[dict]:
    field_values = [
        None,
        "",
        " \t",
        f" {TEST_TOPIC}\n",
        '<b>&amp;"x"\'/</b>',
        "\xa0",
        "Clé",
    ]
    cases = [
        *({"topic": text} for text in field_values),
        *({"msg_key": text} for text in field_values),
        *(
            {"message": text}
            for text in (
                None,
                "",
                "\n",
                envelope(_VALID_BODY),
                *VALID_JSON,
                *INVALID_JSON,
            )
        ),
        {"topic": None, "msg_key": "", "message": " "},
        {"topic": "", "message": "{"},
        {"received_at": datetime.datetime(2025, 3, 29, 23, 59, 59, 999_999)},
        *(
            {
                "message": to_json_body(make_random_person()),
                "received_at": minutes_after_start(_rng.uniform(0, 3000)),
            }
            for _ in range(40)
        ),
        {},
        {},
    ]
    return [
        make_post(5 * i - 10, _VALID_BODY) | overrides
        for i, overrides in enumerate(cases)
    ]


def _make_stored_messages(log_rows: list[dict]) -> list[dict]:
    log_messages = [
        (
            row["topic"],
            None if row["msg_key"] is None else row["msg_key"].decode(),
            row["msg_value"][10:-35].decode(),
        )
        for row in log_rows[len(EDGE_CASE_VALUES) : -298 : 2]
        if row["msg_value"]
    ]
    edge_case_json = '{"page_path":1,"Page_Path":null,"pagePath":2,"_":3,"":4,"__a__b_":5,"É_é":6,"a-b_c":{"x":null}}'
    payloads = [
        None,
        "",
        "plain words",
        "[1]",
        "null",
        edge_case_json,
        edge_case_json,
        edge_case_json + ",",
    ]
    null_key_messages = [
        (topic, None, text)
        for topic in (None, TEST_TOPIC, " x", "Z")
        for text in payloads
    ]
    messages = [*log_messages, *log_messages[:5], *null_key_messages]
    _rng.shuffle(messages)
    columns = schemas.TABLES["stored_messages"].names
    return [
        dict(zip(columns, (f"67e0{i:020x}", *message)))
        for i, message in enumerate(messages)
    ]


CENSUS = _make_census_records()
CENSUS_LINES = _make_census_lines()
LOG = _make_log_records()
POSTS = _make_message_posts()
STORED_MESSAGES = _make_stored_messages(LOG)
TOPICS = [
    {"topic_id": topic_id, "topic_name": name}
    for topic_id, name in zip(
        (TEST_TOPIC, SCORING_TOPIC, *(digit * 24 for digit in "012af")),
        (None, "census", "", " padded ", "R&amp;D", "census", "A&B"),
    )
]
TOPIC_REQUESTS = [
    {"request_id": 20 - 3 * i, "topic_name": name}
    for i, name in enumerate(
        (
            None,
            "",
            " \t",
            "census",
            " census ",
            "Census",
            "padded",
            "R&D",
            "A&B",
            "<new/>",
            " <new/>",
            "é",
            "e\u0301",
        )
    )
]
TABLES = {
    "census": CENSUS,
    "census_lines": CENSUS_LINES,
    "log_records": LOG,
    "message_posts": POSTS,
    "stored_messages": STORED_MESSAGES,
    "topics": TOPICS,
    "topic_requests": TOPIC_REQUESTS,
}
