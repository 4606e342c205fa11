"""Shared fixtures: one local session per test run, the table folders and a
DuckDB connection with every table registered as a view."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from boxset.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    # Python workers import helpers defined in test modules by name
    here = os.path.dirname(os.path.abspath(__file__))
    paths = [here, os.path.dirname(here), os.environ.get("PYTHONPATH", "")]
    os.environ["PYTHONPATH"] = os.pathsep.join(p for p in paths if p)
    scratch = tempfile.mkdtemp(prefix="boxset-tests-")
    session = build_session("local[4]", 4, "boxset-tests",
                            {"spark.checkpoint.dir": f"{scratch}/checkpoints",
                             "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


def duck_views(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(tables_dir)):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{tables_dir}/{name}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_views(sf_dir)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_views(odd_dir)


def register_picture_functions(con):
    """Expose the picture check to DuckDB so that tests can state the
    relational part of ingest jobs in SQL."""
    from duckdb.sqltypes import BLOB, BOOLEAN, INTEGER, VARCHAR

    from boxset.functions import imaging

    con.create_function("picture_ok", lambda b: imaging.inspect(b)[0], [BLOB], BOOLEAN,
                        null_handling="special")
    con.create_function("picture_width", lambda b: imaging.inspect(b)[1], [BLOB], INTEGER,
                        null_handling="special")
    con.create_function("picture_height", lambda b: imaging.inspect(b)[2], [BLOB], INTEGER,
                        null_handling="special")
    con.create_function("picture_channels", lambda b: imaging.inspect(b)[3], [BLOB], INTEGER,
                        null_handling="special")
    con.create_function("picture_reason", lambda b: imaging.inspect(b)[4], [BLOB], VARCHAR,
                        null_handling="special")
    return con


@pytest.fixture(scope="session")
def duck_pics(sf_dir):
    return register_picture_functions(duck_views(sf_dir))


@pytest.fixture(scope="session")
def duck_pics_odd(odd_dir):
    return register_picture_functions(duck_views(odd_dir))
