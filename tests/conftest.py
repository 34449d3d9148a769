import os
import tempfile

import duckdb
import pytest

from textsignal.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]

INPUT_TABLES = ["post_archive", "price_history", "model_scores", "contraction_map", "stop_terms",
                "term_lexicon", "lemma_exceptions"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="textsignal-tests-")
    session = build_session("local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small():
    return os.path.join(DATA_ROOT, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid():
    return os.path.join(DATA_ROOT, "sf0.01")


def duck_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con
