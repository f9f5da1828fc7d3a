"""Verify that every report with a reference SQL query returns exactly the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyward.queries.directory import discover_reports
from tallyward.queries.reference_sql import list_statement_names
from tests.comparison import assert_same_rows

REPORTS = {
    name: report
    for name, report in discover_reports().items()
    if name in list_statement_names()
}
# Reports whose plan changes once tables exceed the broadcast threshold.
SIZE_DEPENDENT_REPORTS = [
    "draft_review",
    "exception_pareto",
    "kpi_trend",
    "mart_draft_reviews",
    "practice_networks",
    "provider_locations",
    "row_disposition",
    "validation_issue_log",
]


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_tables):
    """Run the selected reports concurrently, since each spends most of its time waiting on such small inputs."""
    report_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "odd_results" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda report: report(spark, odd_tables).toArrow(), REPORTS[name]
            )
            for name in report_names
        }


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql_on_edge_cases(odd_results, odd_expected, name):
    assert_same_rows(odd_results[name].result(), odd_expected.result(name))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", SIZE_DEPENDENT_REPORTS)
def test_report_matches_reference_sql_with_large_data_plan(
    spark, medium_tables, medium_expected, name
):
    assert_same_rows(
        REPORTS[name](spark, medium_tables).toArrow(), medium_expected.result(name)
    )
