"""Test that every job with a `.sql` spec returns exactly the result of running that spec in DuckDB."""

import pytest

from chartlake.jobs import discover_jobs
from chartlake.plans.specs import get_spec_sql
from chartlake.stages.silver import NoSilverData
from tests.support import assert_matches_spec, write_tables

JOBS = {name: job for name, job in discover_jobs().items() if get_spec_sql(job)}
JOBS_REQUIRING_SILVER = (
    "lakehouse_end_to_end",
    "lakehouse_from_tables",
    "lakehouse_resume_after_stop",
)


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["generated", "odd", "empty"])
def test_job_matches_sql_spec(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    job = JOBS[name]
    if tables == "empty" and name in JOBS_REQUIRING_SILVER:
        with pytest.raises(NoSilverData):
            job(spark, data_dir)
    else:
        assert_matches_spec(job, job(spark, data_dir), data_dir)
