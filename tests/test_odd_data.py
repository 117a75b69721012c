"""The jobs on the odd tables: NULL keys and times, repeated rows, repeated keys."""

from __future__ import annotations

import pytest

from tests.conftest import rows_equal
from tests.test_result_sql import JOBS, SQL, duck

SKIP = {"incremental_event_load"}


@pytest.mark.parametrize("name", sorted(n for n in JOBS if n in SQL and n not in SKIP))
def test_job_matches_result_sql_on_odd_rows(spark, odd_dir, name):
    df = JOBS[name](spark, odd_dir)
    cols, want = duck(odd_dir, SQL[name])
    assert df.columns == cols
    rows_equal([tuple(r) for r in df.collect()], want)
