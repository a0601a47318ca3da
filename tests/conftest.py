import math
import os

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["trip_lines", "taxi_zones", "landmarks", "postal_areas", "task_requests"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("hotgrid-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def duck_for(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def normalized(rows):
    def norm(r):
        return tuple(round(v, 6) if isinstance(v, float) and not math.isnan(v) else v for v in r)

    return sorted((norm(tuple(r)) for r in rows), key=repr)


def assert_same_rows(df, con, sql):
    got = normalized(df.collect())
    want = normalized(con.execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
