"""Field decoding of extract lines, and rate arithmetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from boletim.functions.dates import epi_week, parse_report_date
from boletim.functions.rates import rate


def with_int(text):
    # A state row with ``text`` in the population field (field 10).
    return f"Norte;AA;;11;;;;2022-08-07;32;{text};1;1;0;0;;;"


@pytest.mark.parametrize(
    "num,den,scale,expected",
    [
        (1, 0, 100, None),
        (1, None, 100, None),
        (None, 5, 100, None),
        (1, 800, 100, 0.13),
        (23, 160, 100, 14.37),
        (23, 4000, 100, 0.58),
        (37, 4000, 100, 0.92),
        (30000, 1000000, 100000, 3000.0),
        (2147483647, 1, 100000, 214748364700000.0),
    ],
)
def test_rate(spark, num, den, scale, expected):
    df = spark.createDataFrame([(num, den)], "a int, b int")
    assert df.select(rate("a", "b", scale)).first()[0] == expected


@pytest.mark.parametrize(
    "text,valid",
    [("2020-09-01", True), ("2020-9-1", False), ("2020-02-30", False), ("2020-09-01 ", False), ("x", False)],
)
def test_report_date_parsing(spark, text, valid):
    df = spark.createDataFrame([(text,)], "data string")
    assert (df.select(parse_report_date("data")).first()[0] is not None) == valid


@pytest.mark.parametrize(
    "day,week",
    [
        ("2019-12-29", 1),  # the week from this Sunday holds four days of 2020
        ("2020-01-01", 1),
        ("2020-01-04", 1),
        ("2020-01-05", 2),
        ("2020-03-01", 10),
        ("2020-09-20", 39),
        ("2021-01-02", 53),
        ("2021-01-03", 1),
        ("2022-01-01", 52),
        ("2022-01-02", 1),
    ],
)
def test_epidemiological_week(spark, day, week):
    df = spark.createDataFrame([(day,)], "d string").select(F.to_date("d").alias("d"))
    assert df.select(epi_week("d")).first()[0] == week


def test_only_one_complete_object_is_decoded(spark):
    from boletim.functions.messages import parse_object

    # Payloads made up for the test; the later ones hold more or less than one object.
    texts = ['{"a":1}', ' {"a":{"b":[1]}} \n', '{"a":1} xyz', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}],[1', '{"a":', "[1]", ""]
    rows = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "i int, value binary")
    valid = [r.ok for r in rows.select("i", parse_object("value").isNotNull().alias("ok")).orderBy("i").collect()]
    assert valid == [True, True, *[False] * 7]
