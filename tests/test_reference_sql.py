"""Every job that has reference SQL returns exactly what the SQL returns, on clean and dirty tables."""

import glob
import os
import re

import pytest

from frames import compare, data_dir, duck
from giftlens.plans import jobs

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "giftlens", "plans", "sql")
SQL_FILES = sorted(glob.glob(os.path.join(SQL_DIR, "*.sql")))


def _keys(sql: str, columns: list[str]) -> list[str] | None:
    m = re.search(r"-- key: (.*)", sql)
    if m:
        return [k.strip() for k in m.group(1).split(",")]
    return ["donor_id"] if "donor_id" in columns else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("path", SQL_FILES, ids=[os.path.basename(p)[:-4] for p in SQL_FILES])
def test_job_matches_reference_sql(spark, path, folder):
    root = data_dir(folder)
    if not os.path.isdir(root):
        pytest.skip(f"{root} not present")
    name = os.path.basename(path)[:-4]
    with open(path) as fh:
        sql = fh.read()
    df = getattr(jobs, name)(spark, root)
    problems = compare(df, sql, duck(root), _keys(sql, df.columns))
    assert not problems, problems
