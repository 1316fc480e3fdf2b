"""Shared fixtures: one local Spark session and the test-data folder.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from hopsale.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="hopsale-tests-")
    s = build_session("local[8]", shuffle_partitions=8, conf={
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    })
    s.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="hopsale-out-")


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")


def duck_with_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con


def _normalized(con, rel_sql: str) -> str:
    """Project timestamps to epoch microseconds so both sides compare exactly."""
    cols = con.execute(f"DESCRIBE {rel_sql}").fetchall()
    out = []
    for name, typ, *_ in cols:
        q = f'"{name}"'
        if typ.startswith("TIMESTAMP"):
            out.append(f"epoch_us({q}) AS {q}")
        elif typ == "BLOB":
            out.append(f"hex({q}) AS {q}")
        else:
            out.append(q)
    return f"SELECT {', '.join(out)} FROM {rel_sql}"


def assert_matches_sql(df, data_dir: str, sql: str, out_dir: str, name: str) -> int:
    """Write ``df`` to parquet and check it equals ``sql`` as a multiset of rows."""
    path = os.path.join(out_dir, name)
    df.write.mode("overwrite").parquet(path)
    con = duck_with_tables(data_dir)
    con.execute(f"CREATE TABLE expected AS {sql}")
    con.execute(f"CREATE VIEW got AS SELECT * FROM read_parquet('{path}/*.parquet')")
    got_cols = [r[0] for r in con.execute("DESCRIBE got").fetchall()]
    exp_cols = [r[0] for r in con.execute("DESCRIBE expected").fetchall()]
    assert got_cols == exp_cols, (got_cols, exp_cols)
    g = _normalized(con, "got")
    e = _normalized(con, "expected")
    n_got = con.execute("SELECT count(*) FROM got").fetchone()[0]
    n_exp = con.execute("SELECT count(*) FROM expected").fetchone()[0]
    extra = con.execute(f"SELECT * FROM ({g} EXCEPT ALL {e}) LIMIT 5").fetchall()
    missing = con.execute(f"SELECT * FROM ({e} EXCEPT ALL {g}) LIMIT 5").fetchall()
    assert n_got == n_exp and not extra and not missing, (
        f"{name}: got {n_got} rows, expected {n_exp}; extra {extra}; missing {missing}")
    return n_got
