import math
import os

import duckdb
import pytest
from pyspark.sql import SparkSession

from quarry.plans.catalog import table_path

TABLES = ("property_sales", "ctg_exams", "lab_lines", "image_pixels", "image_files")


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("quarry-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", str(checkpoints))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


def duck_rows(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = table_path(tables_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def norm(value, places=6):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places)
    return value


def canon(rows, places=6):
    return sorted((tuple(norm(v, places) for v in r) for r in rows),
                  key=lambda t: tuple((v is None, str(type(v)), v if v is not None else 0) for v in t))


def assert_same_rows(df, expected_rows, places=6, ordered=False):
    got = [tuple(r) for r in df.collect()]
    if ordered:
        assert [tuple(norm(v, places) for v in r) for r in got] == \
               [tuple(norm(v, places) for v in r) for r in expected_rows]
    else:
        assert canon(got, places) == canon(expected_rows, places)
