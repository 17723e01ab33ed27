"""Every report with a plain DuckDB statement matches it on real and odd tables."""

from __future__ import annotations

import pytest

from accrualkit.plans import runs
from accrualkit.plans.plain_sql import plain_sql, plain_sql_names
from tests.compare import KEYS, ROUNDED, compare, duck_rows, duck_tables
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def duck():
    return {f: duck_tables(data_dir(f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", plain_sql_names())
def test_report_matches_plain_sql(spark, duck, folder, name):
    expected = duck_rows(duck[folder], plain_sql(name))
    got = [r.asDict() for r in getattr(runs, name)(spark, data_dir(folder)).collect()]
    problems = compare(got, expected, KEYS[name], absolute=0.011 if name in ROUNDED else 1e-6)
    assert not problems, "\n".join(problems[:20])
