"""Check that every job with a SQL definition matches that query's results exactly."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from leadledger.cli import discover_jobs
from leadledger.config import Filters, Period
from leadledger.definitions import list_definitions, load_definition
from tests.building import write_tables
from tests.comparing import assert_matches_sql
from tests.odd_tables import generate_edge_case_tables

DEFINED_JOBS = {
    name: job for name, job in discover_jobs().items() if name in list_definitions()
}

# Job arguments assumed by the SQL definitions.
PERIOD = Period(datetime(2023, 1, 1), datetime(2025, 7, 1))
FILTER_CASES = {
    "by_verdict": Filters(verdict="조건 충족"),
    "by_type": Filters(member_type="신차딜러(수입)"),
    "by_insurer": Filters(new_insurer="삼성화재"),
    "by_manager": Filters(counsel_manager="aN"),
    "by_member": Filters(member_name="김_"),
    "combined": Filters("조건 충족", "신차딜러(수입)", "삼성화재", "aN", "김_"),
}
JOB_ARGUMENTS = {
    "activity_expiry_list": {"run_day": date(2026, 1, 1)},
    "cancellation_download": {"period": PERIOD},
    "contract_changes_since": {"as_of": PERIOD.end},
    "contract_download": {"period": PERIOD},
    "contract_eligibility_search": {"period": PERIOD, "searches": FILTER_CASES},
    "incremental_change_capture": {"first_mark": datetime(2025, 12, 1)},
    "renewal_due_list": {"run_day": date(2026, 1, 1)},
}


@pytest.fixture(scope="module")
def comparisons(request, spark, supplied, tmp_path_factory):
    """Run the selected comparisons concurrently, since each uses only one or two cores."""
    source_dirs = {
        "supplied": str(supplied / "sf0.01"),
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }

    def run_comparison(name: str, tables: str) -> None:
        source_dir = source_dirs[tables]
        result_df = DEFINED_JOBS[name](spark, source_dir, **JOB_ARGUMENTS.get(name, {}))
        rows = assert_matches_sql(result_df, load_definition(name), source_dir)
        assert rows or tables == "empty", "the tables give this job nothing to find"

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.name: pool.submit(run_comparison, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["supplied", "odd", "empty"])
@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_matches_sql_definition(request, comparisons, name, tables):
    comparisons[request.node.name].result()


def test_only_separately_tested_jobs_lack_sql_definition():
    jobs_without_sql = {name for name in discover_jobs() if name not in DEFINED_JOBS}
    approx_jobs = {
        name
        for name in jobs_without_sql
        if name.startswith("approx_") or name.endswith("_model")
    }
    streaming_jobs = {name for name in jobs_without_sql if name.startswith("stream_")}
    other_jobs = {"mask_personal_data", "member_segments", "warehouse_initial_load"}
    other_jobs |= {"eligibility_change_feed", "report_rule_change_preview"}
    assert jobs_without_sql == approx_jobs | streaming_jobs | other_jobs
