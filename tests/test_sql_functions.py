"""ST_Contains and ST_Within as a SQL user calls them, on edge cases."""

import pytest

from hotgrid.functions.sql import register_sql_functions


@pytest.fixture(scope="module")
def sql(spark):
    register_sql_functions(spark)
    return lambda q: spark.sql(f"SELECT {q} AS r").first()["r"]


@pytest.mark.parametrize(
    "rect, point, expected",
    [
        ("0,0,2,2", "1,1", True),
        ("2,2,0,0", "1,1", True),
        ("0,0,2,2", "0,1", True),
        ("0,0,2,2", "2,2", True),
        ("0,2,2,0", "1,1", False),
        ("1,1,1,1", "1,1", True),
        ("0,0,NaN,2", "1,1", False),
        ("0,0,2,2", "1,1,9", True),
        ("0,0,2,2", "a,b", False),
        ("0,0,2,2", "1", False),
        ("0,0,2,2", "", False),
        ("0,0,2", "1,1", False),
        ("0,0,2,2,7", "1,1", True),
    ],
)
def test_contains(sql, rect, point, expected):
    assert sql(f"ST_Contains('{rect}', '{point}')") is expected


def test_contains_null(sql):
    assert sql("ST_Contains('0,0,2,2', CAST(NULL AS STRING))") is False
    assert sql("ST_Contains(CAST(NULL AS STRING), '1,1')") is False


@pytest.mark.parametrize(
    "p1, p2, d, expected",
    [
        ("0,0", "3,4", 5.0, True),
        ("0,0", "3,4", 4.999, False),
        ("1,1", "1,1", 0.0, False),
        ("1,1", "1,1", -1.0, False),
        ("-1e-20,0", "1,0", 1.0, True),
        ("1,1,9", "1,1", 1.0, True),
        ("NaN,1", "1,1", 1.0, False),
    ],
)
def test_within(sql, p1, p2, d, expected):
    assert sql(f"ST_Within('{p1}', '{p2}', {d}D)") is expected


def test_within_nan_distance(sql):
    assert sql("ST_Within('1,1', '1,1', double('NaN'))") is False
