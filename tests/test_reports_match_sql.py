"""Check each report against its reference SQL, if it has one, on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cartilha.reports import get_all_reports, get_report_sql
from tests.support.schemas import run_with_schema_check
from tests.support.tables import assert_rows_approx_equal, database

REPORTS_WITH_SQL = {
    name: report for name, report in get_all_reports().items() if get_report_sql(report)
}

# Columns whose values vary between runs and cannot be reproduced by the reference SQL.
NONDETERMINISTIC_COLUMNS = {
    "silver_integrated": ["_data_ingestao_silver"],
    "medallion_run": ["size_kb"],
    "stream_gold_documents": ["timestamp_ingestao"],
}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected reports, run concurrently because a single report leaves most cores idle."""

    def run_report(name, data_dir):
        result_df = run_with_schema_check(REPORTS_WITH_SQL[name], spark, data_dir).drop(
            *NONDETERMINISTIC_COLUMNS.get(name, [])
        )
        return result_df.columns, result_df.collect()

    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_params = [
        item.callspec.params for item in module_tests if "results" in item.fixturenames
    ]
    cases = [
        (params["name"], folders[params["data_dir"]])
        for params in selected_params
        if params["data_dir"] in folders
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_report, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_reference_sql(results, name, data_dir):
    columns, rows = results[name, data_dir].result()
    expected = database(data_dir).execute(get_report_sql(REPORTS_WITH_SQL[name]))
    assert columns == [column[0] for column in expected.description]
    assert_rows_approx_equal(rows, expected.fetchall())


def test_reports_without_sql_match_expected_schema(spark, folders):
    reports_without_sql = [
        report
        for name, report in get_all_reports().items()
        if name not in REPORTS_WITH_SQL
    ]
    with ThreadPoolExecutor(6) as pool:
        list(
            pool.map(
                lambda report: run_with_schema_check(report, spark, folders["empty"]),
                reports_without_sql,
            )
        )
