import os

import duckdb
import pytest

from kbgram.session import local_session

TABLES = ("gram_lines", "stop_words", "stage_lines", "scored_lines",
          "held_out_passages", "completion_requests", "suggestion_log", "documents")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "0.01") -> str:
    return os.path.join(data_root(), f"sf{sf}")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = local_session(cores=8, shuffle_partitions=8)
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s
    s.stop()


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def data_dir(name: str) -> str:
    """``sf0.01``-style names under the test data folder, or ``odd``."""
    return os.path.join(data_root(), name)


_DUCKS: dict = {}


def duck_at(name: str):
    if name not in _DUCKS:
        _DUCKS[name] = duck_for(data_dir(name))
    return _DUCKS[name]


@pytest.fixture(scope="session")
def duck():
    return duck_at("sf0.01")


DATASETS = ("sf0.01", "odd")
