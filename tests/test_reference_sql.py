"""Every query that has reference SQL returns exactly what DuckDB computes from it."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from aerolake.plans import jobs
from conftest import duck, rows_of

SQL_DIR = Path(jobs.__file__).resolve().parents[1] / "operators" / "sql"
QUERIES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def table_sets(data_root):
    sets = [os.path.join(data_root, "sf0.01")]
    odd = os.path.join(data_root, "odd")
    if os.path.isdir(odd):
        sets.append(odd)
    return sets


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, data_root, name):
    sql = (SQL_DIR / f"{name}.sql").read_text()
    for root in table_sets(data_root):
        ours = rows_of(getattr(jobs, name)(spark, root).collect())
        theirs = rows_of(duck(root).sql(sql).fetchall())
        assert len(ours) == len(theirs), (name, root)
        assert ours == theirs, (name, root)
