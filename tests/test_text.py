"""Tests that compare the number parsers with Python's ``float`` on all short strings of relevant characters."""

import itertools
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from doselens.functions.text import (
    parse_decimal_sql,
    parse_name_list,
    parse_number_list,
)

# Synthetic malformed values. Java or Python would parse some of them as numbers.
NUMBER_LIKE_STRINGS = [
    "nan",
    "NaN",
    "inf",
    "Infinity",
    "1d",
    "1f",
    "0x1p0",
    "1_0",
    "١",
    "1\t",
    "1\r",
    "1e999",
    "...",
]


@pytest.fixture(scope="module")
def texts(spark):
    short_strings = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product("01.e+- ,]\n", repeat=length)
    ]
    return spark.createDataFrame(
        pd.DataFrame({"text": short_strings + NUMBER_LIKE_STRINGS})
    )


def parse_number(text):
    try:
        return float(text) if set(text) <= set("0123456789.e+-") else None
    except ValueError:
        return None


def test_parse_decimal_returns_finite_number_or_null(texts):
    for text, actual in texts.select(
        "text", F.expr(parse_decimal_sql("text"))
    ).collect():
        expected = parse_number(text)
        assert actual == (None if expected == math.inf else expected), repr(text)


def test_parse_number_list_returns_null_unless_all_tokens_are_numeric(texts):
    for text, actual in texts.select("text", parse_number_list("text")).collect():
        tokens = text.translate(str.maketrans("", "", "[],\n")).split(" ")
        expected = [parse_number(token) for token in tokens if token]
        assert actual == (
            expected if expected and None not in expected else None
        ), repr(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Index(['a', '',\n 'b c'], dtype='object')", ["a", "", "b c"]),
        ("Index(['a', 'cut", ["a"]),
        ("[]", []),
    ],
)
def test_parse_name_list_stops_at_first_closing_bracket(spark, text, expected):
    assert (
        spark.range(1)
        .select(F.lit(text).alias("text"))
        .select(parse_name_list("text"))
        .first()[0]
        == expected
    )
