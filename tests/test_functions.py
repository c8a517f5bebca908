"""Tests for column expressions. All personal data and malformed text here are synthetic."""

from __future__ import annotations

import unicodedata
from datetime import date, datetime
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from leadledger.codes import FAIL, PASS, UNKNOWN
from leadledger.functions import conditions
from leadledger.functions.masking import MASKS
from leadledger.operators.conform import conform
from leadledger.operators.quotes import with_sorted_quotes
from leadledger.sources.catalog import DATE, BOOLEAN, TIME, TINYINT, Field, TableSpec
from tests.building import create_df
from tests.comparing import collect_sorted


def evaluate_expression(spark, expression, inputs):
    """Evaluate an expression over the ``text`` column and map each input to its result."""
    df = create_df(spark, "text string", [[text] for text in inputs])
    return dict(df.select("text", expression).collect())


def test_verdict_and_reasons_for_all_status_combinations(spark):
    combinations = list(product([PASS, FAIL, UNKNOWN], repeat=4))
    messages = {"a": "a", "b": None, "c": "c", "d": "d"}
    results = [
        conditions.ConditionResult(F.col(name), F.lit(text))
        for name, text in messages.items()
    ]
    status = conditions.worst_status(results)
    df = create_df(spark, "a string, b string, c string, d string", combinations)
    actual = df.select(
        F.struct("*"), status, conditions.reasons(results, status)
    ).collect()

    assert len(actual) == 81
    for statuses, verdict, reasons in actual:
        assert verdict == min(statuses, key=[FAIL, UNKNOWN, PASS].index)
        assert reasons == " / ".join(
            name for name in "acd" if statuses[name] == verdict
        )


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            BOOLEAN,
            {"0": False, " 1 ": True, "": None, None: None},
            ["Y", "true", "01", "1\n", "\t1"],
        ),
        (
            DATE,
            {" 2024-02-29 ": date(2024, 2, 29), "0000-00-00": None, "  ": None},
            [
                "2026-02-30",
                "2026-01",
                "2026-1-1",
                "2026-01-01 00:00:00",
                "0000-01-01",
                "미정",
            ],
        ),
        (
            TIME,
            {
                "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
                "0000-00-00 00:00:00": None,
            },
            [
                "2026-01-01",
                "2026-01-01 24:00:00",
                "2026-01-01 00:00:00.5",
                "0000-00-00",
            ],
        ),
        (TINYINT, {"-3": -3}, ["300", "1.0"]),
    ],
)
def test_conform_parses_valid_values_and_flags_invalid_ones(
    spark, data_type, readable, unreadable
):
    inputs = [*readable, *unreadable]
    raw_df = create_df(
        spark, "text string, value string", zip(inputs, inputs, strict=True)
    )
    typed_df = conform(raw_df, TableSpec("table", (Field("value", data_type),))).typed
    actual = {row.text: (row.value, row.bad_columns) for row in typed_df.collect()}
    expected = {text: (value, None) for text, value in readable.items()}
    assert actual == expected | dict.fromkeys(unreadable, (None, "value"))


def test_parses_and_sorts_json_quotes(spark):
    cases = {
        '{"B": 2,\n "A":"002", " c ":1}': [(1, " c "), (2, "A"), (2, "B")],
        '{"A":1,"B":2,"A":3,"B":null}': [(3, "A")],
        '{"A":"812,300원","B":1.0,"C":1e3,"D":-1,"E":true,"F":[1],"G":{"H":1},"I":"1\\n","J":0}': [
            (0, "J")
        ],
        '{"A":999999999999999999,"B":1000000000000000000}': [
            (999_999_999_999_999_999, "A")
        ],
        '{"\\u0041":1,"end":2,"":3}': [(1, "A"), (2, "end"), (3, "")],
    }
    deep_array = "[" * 1100 + '{"C":[1,"]"]}' + "]" * 1100
    huge_number = "9" * 1200
    cases['{"A":-0,"B":2,"C":-0.0,"D":[-0,1e-0],"-0 ":3}'] = [(2, "B"), (3, "-0 ")]
    cases[f'{{"A":{huge_number},"B":2,"C":0.{huge_number},"{huge_number}":3}}'] = [
        (2, "B"),
        (3, huge_number),
    ]
    cases[f'{{"A":{deep_array},"B":2,"memo":"{"[" * 2000}"}}'] = [(2, "B")]
    invalid_inputs = [
        None,
        "",
        "null",
        "12",
        "전화로 안내",
        '[{"A":1}]',
        '{"A":1',
        '{"A":1,}',
        "{'A':1}",
    ]
    invalid_inputs += [
        '{"A":1} x',
        '{"A":1}]',
        '{"A":1},{"end":0}]',
        '{"A":007}',
        '{"A":1,"B":NaN}',
    ]
    invalid_inputs += [
        f'{{"A":{deep_array.replace(",", ",,")},"B":2}}',
        f'{{"B":2}}{deep_array}',
        f'{{"A":0{huge_number},"B":2}}',
    ]
    cases |= {text: [] for text in [*invalid_inputs, "{}"]}
    estimates_df = create_df(
        spark, "estimate_id long, insurer_amounts string", enumerate(cases)
    )
    actual = [
        quotes or [] for _, quotes in collect_sorted(with_sorted_quotes(estimates_df))
    ]
    assert actual == list(cases.values())


DECOMPOSED_NAME = unicodedata.normalize("NFD", "김가람")


@pytest.mark.parametrize(
    ("kind", "masks"),
    [
        (
            "name",
            {
                "김가람": "김***",
                DECOMPOSED_NAME: DECOMPOSED_NAME[:3] + "***",
                "Al": "A***",
            },
        ),
        (
            "name",
            {"김": "***", DECOMPOSED_NAME[:3]: "***", "김*": "***", " 김가": "***"},
        ),
        (
            "number",
            {"000-1234-5678 ": "***5678", "12가3456": "***3456", "123456": "***"},
        ),
        ("number", {"***5678": "***", "--1--5678": "***", "없음": "***"}),
        (
            "email",
            {
                "gil@example.test": "g***@example.test",
                "g@example.test": "***@example.test",
            },
        ),
        (
            "email",
            {"@example.test": "***", "***@example.test": "***", "no address": "n***"},
        ),
    ],
)
def test_masks_personal_data(spark, kind, masks):
    masks = masks | {None: None, "": ""}
    assert evaluate_expression(spark, MASKS[kind]("text"), masks) == masks


@pytest.mark.parametrize("kind", MASKS)
def test_masking_hides_at_least_one_alphanumeric_character(spark, kind):
    rng = Random(1)
    tokens = [*"ab12*@.- \n김é🚗٣", DECOMPOSED_NAME[:3], "***", "1234"]
    values = {"".join(rng.choices(tokens, k=rng.randint(1, 9))) for _ in range(5_000)}
    for value, masked in evaluate_expression(
        spark, MASKS[kind]("text"), values
    ).items():
        if any(map(str.isalnum, value)):
            assert sum(map(str.isalnum, masked)) < sum(map(str.isalnum, value)), (
                value,
                masked,
            )
