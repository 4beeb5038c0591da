import math
import os

import duckdb
import pytest

from sporeline.session import local_session

TABLES = ["occurrence", "multimedia", "stored_files", "fetch_responses", "taxon_pages",
          "species_summaries", "image_features", "eval_logits", "batch_log"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="sporeline-tests")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def duck_views(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df, places=6):
    return sorted((tuple(_norm(x, places) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql, places=6):
    return sorted((tuple(_norm(x, places) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql, places=6):
    got = rows_of(df, places)
    want = duck_rows(con, sql, places)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
