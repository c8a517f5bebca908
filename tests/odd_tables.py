"""Generate small random tables with a high density of edge cases.

The data includes nulls in nullable columns, ties, timestamps one microsecond off a boundary or
in a daylight-saving gap, dangling and cyclic foreign keys, skewed keys and duplicate rows. All
names, phone numbers and malformed text are synthetic.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from leadledger.sources.catalog import (
    DATE,
    BOOLEAN,
    SOURCE_TABLES,
    SPECS,
    TEXT,
    TIME,
    Field,
)

ROW_COUNTS = {
    "counsel_application": 400,
    "counsel_extract": 250,
    "counsel_vehicle": 700,
    "counsel_status_log": 1800,
    "ad_point_transactions": 500,
    "users": 40,
    "policyholder": 80,
    "manager": 10,
    "common_code": 70,
    "comparison_request": 200,
    "comparison_request_vehicle": 300,
    "comparison_estimate": 500,
    "gift": 3,
}

TIMESTAMPS = [
    datetime(2023, 1, 1),
    datetime(2024, 1, 10, 2, 30),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2025, 7, 1),
    datetime(2025, 11, 2),
    datetime(2025, 12, 1),
]
TIME_OFFSETS = [
    timedelta(minutes=minutes) for minutes in (0, 0, 0, 10, 30, 60, 240, 43_200, 86_400)
]
MICROSECOND_OFFSETS = [
    timedelta(microseconds=micros) for micros in (0, 0, 0, 1, -1, 999_999)
]
DATES = [
    date(2024, 3, 10),
    date(2024, 5, 9),
    date(2025, 7, 1),
    date(2026, 1, 1),
    date(2026, 4, 1),
]

STATUSES = ["ACCUMULATE_PENDING", "JOIN_COMPLETED"] * 3 + ["JOIN_CANCELLED"] * 2
STATUSES += ["QUOTING", "CLOSED", "join_completed"]
INSURERS = ["SAMSUNG", "SAMSUNG", "DB", "KB", "ETC", "db", ""]
PHONES = [f"000-1{number:04d}" for number in range(45)] + [
    "000 1 0001",
    "000-0000-0000",
    "12-34",
]
FREE_TEXT = [
    "김가람",
    "김",
    " 이 봄 ",
    'a "b", c',
    "DAN\\_%",
    "줄\n바꿈",
    "",
    "Joanna 🚗",
    "myTEST",
]
COLUMN_CHOICES = {
    "business_card_status": ["APPROVED"] * 8 + ["REJECTED", "반려", "rejected"],
    "business_sub_type": ["IMPORTED", "IMPORTED", "DOMESTIC", "imported"],
    "business_type": ["NEW_CAR_DEALER"] * 4
    + ["PLANNER", "USED_CAR_DEALER", "AGENT", "GA"],
    "channel_path": ["DEALER_APP", "RENEWAL", "CS", "WEB", "CS ", ""],
    "common_code": ["SAMSUNG", "CS", "ACCUMULATE_PENDING"],
    "counsel_status": STATUSES,
    "customer_phone_number": PHONES,
    "customer_sub_phone_number": PHONES + [None] * 60,
    "decision": ["APPROVED", "APPROVED", "REJECTED", "approved"],
    "exist_insurer_code": INSURERS,
    "group_code": [
        "INSURER",
        "CHANNEL_PATH",
        "COUNSEL_STATUS",
        "SALES_CHANNEL",
        "SALES_CHANNEL",
    ],
    "insurer_amounts": [
        '{"SAMSUNG":500,"DB":500,"KB":"700"}',
        '{ "KB" : 100 ,\n "db":"0090", "ETC":null, "memo":{"DB":1}}',
        '{"DB":1,"SAMSUNG":3,"DB":4,"KB":5,"KB":"5,000원"}',
        '{"DB":1.5,"KB":-3,"SAMSUNG":800}',
        '{"DB":100,"KB"',
        '{"DB":100} 확인',
        '[{"DB":100}]',
        "{}",
        "",
    ],
    "join_insurer_code": INSURERS,
    "log_type": ["STATUS_CHANGE", "STATUS_CHANGE", "CALL"],
    "name": FREE_TEXT + ["QA 테스트"],
    "new_counsel_status": STATUSES,
    "previous_counsel_status": STATUSES,
    "registration_type": ["NEW_CAR", "USED_CAR", "new_car"],
    "source": ["SYSTEM", "SYSTEM", "EVENT", "system"],
    "status": ["COMPLETED"] * 4 + ["PENDING", "REJECTED", "COMPLETED "],
    "type": ["ACCUMULATE", "ACCUMULATE", "WITHDRAW", "ADJUST"],
    "user_name": FREE_TEXT + ["테스트 회원"],
    "vehicle_usage_code": ["PERSONAL"] * 4 + ["COMMERCIAL", "OTHER", "%s"],
    "verdict_seen": ["조건 충족", "조건 미충족", "조건 미충족", "확인 필요"],
    "vin": ["VIN0"] * 10
    + [" vin0 ", "", " "]
    + [f"VIN{number}" for number in range(1, 25)],
}
MALFORMED_VALUES = [
    "",
    " ",
    "0000-00-00",
    "0000-00-00 00:00:00",
    "2026-02-30",
    "2026-01",
    "Y",
    "true",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every source table, the extract and the review decisions."""
    rng = Random(seed)

    def generate_value(field: Field) -> object:
        non_nullable = field.name == "created_at" or (field.required and field.parent)
        if not non_nullable and rng.random() < 0.08:
            return None
        if field.parent:
            is_hot_key = rng.random() < 0.2
            return rng.randint(
                1, 3 if is_hot_key else ROW_COUNTS[field.parent] * 11 // 10
            )
        if field.type == TIME:
            return (
                rng.choice(TIMESTAMPS)
                + rng.choice(TIME_OFFSETS)
                + rng.choice(MICROSECOND_OFFSETS)
            )
        if field.type == BOOLEAN:
            return rng.random() < 0.1
        choices = {DATE: DATES, TEXT: COLUMN_CHOICES.get(field.name, FREE_TEXT)}
        return rng.choice(choices.get(field.type, [-1, 0, 1, 1, 2, 3, 100]))

    def generate_rows(table: str, count: int) -> list[dict]:
        spec = SPECS[table]
        rows = [
            {field.name: generate_value(field) for field in spec.fields}
            | {spec.key: key}
            for key in range(1, count + 1)
        ]
        for fk_column in (field.name for field in spec.fields if field.parent == table):
            for row in rng.sample(rows, count // 3):
                row[fk_column] = None
            (
                rows[3][fk_column],
                rows[4][fk_column],
                rows[5][fk_column],
                rows[6][fk_column],
            ) = (4, 6, 5, 6)
        return rows

    def to_raw_value(value: object) -> object:
        if not isinstance(value, bool | date):
            return value
        if rng.random() < 0.03:
            return rng.choice(MALFORMED_VALUES)
        text = str(int(value)) if isinstance(value, bool) else str(value)[:19]
        return rng.choice([text, text, f" {text} "])

    tables = {
        spec.name: generate_rows(spec.name, ROW_COUNTS[spec.name])
        for spec in SOURCE_TABLES
    }
    for spec in SOURCE_TABLES:
        if spec.insert_only:
            tables[spec.name] += rng.choices(
                tables[spec.name], k=ROW_COUNTS[spec.name] // 8
            )
        rng.shuffle(tables[spec.name])
    for transaction in tables["ad_point_transactions"]:
        transaction["id"] = (transaction["id"] - 100) * 5_000
    for code in tables["common_code"][:10]:
        code["code_id"] = rng.choice([None, 1, 2, 9])
    tables["counsel_extract"] = [
        {name: to_raw_value(value) for name, value in row.items()}
        | {
            "extract_id": row["counsel_id"],
            "batch_date": date(2026, 1, rng.randint(2, 4)),
            "counsel_id": generate_value(
                Field("counsel_id", parent="counsel_application")
            ),
        }
        for row in generate_rows("counsel_application", ROW_COUNTS["counsel_extract"])
    ]
    decisions = [
        row for row in generate_rows("review_decision", 900) if row["decided_at"]
    ]
    tables["review_decision"] = decisions + decisions[:50]
    return tables
