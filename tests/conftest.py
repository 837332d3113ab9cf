import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from loanlens.sources.tables import ALL_TABLES


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; tests require TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]").appName("loanlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="loanlens-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str, sql: str):
    """Run equivalent SQL in DuckDB over the tables of ``data_dir`` (views under their own names)."""
    con = duckdb.connect()
    for t in ALL_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits=6):
    if isinstance(v, float):
        return "nan" if v != v else round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df, cols=None, digits=6):
    cols = cols or df.columns
    return sorted((tuple(_norm(r[c], digits) for c in cols) for r in df.collect()), key=repr)


def assert_matches_sql(df, data_dir: str, sql: str, digits=6):
    cols, drows = duck(data_dir, sql)
    idx = [cols.index(c) for c in df.columns]
    expected = sorted((tuple(_norm(r[i], digits) for i in idx) for r in drows), key=repr)
    got = rows_of(df, digits=digits)
    assert len(got) == len(expected)
    assert got == expected
