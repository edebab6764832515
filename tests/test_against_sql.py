"""The whole job against an independent SQL statement of it, run by DuckDB."""

from pathlib import Path

import duckdb
import pytest

import peerscore
from peerscore.plans import similarity

SQL = (Path(peerscore.__file__).parent / "plans" / "similar_people.sql").read_text()


def duck(folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW assessments AS SELECT * FROM '{folder}/assessments.parquet'")
    return set(con.execute(SQL).fetchall())


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01"])
def test_job_matches_sql(spark, data_dir, sample):
    folder = data_dir / sample
    got = similarity.find_similar(spark.read.parquet(str(folder / "assessments.parquet")))
    rows = {tuple(r) for r in got.collect()}
    assert rows == duck(folder)


def test_job_on_odd_rows_matches_sql(spark, data_dir):
    folder = data_dir.parent / "odd" if not (data_dir / "odd").exists() else data_dir / "odd"
    got = similarity.find_similar(spark.read.parquet(str(folder / "assessments.parquet")))
    assert {tuple(r) for r in got.collect()} == duck(folder)


def test_results_are_symmetric_and_unique(spark, data_dir):
    got = similarity.find_similar(spark.read.parquet(str(data_dir / "sf0.01" / "assessments.parquet"))).collect()
    keys = [r.row_key for r in got]
    assert len(keys) == len(set(keys))
    pairs = {(r.tenant_id, r.test_id, r.user_id, r.other_user_id): r.similarity for r in got}
    for (t, s, u, o), sim in pairs.items():
        assert u != o
        assert pairs[(t, s, o, u)] == sim
