"""Compare the catalog queries with their reference SQL."""

import inspect
import re
from pathlib import Path

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    rows,
    run_sql,
    settings,
    get_reference_sql,
)
from truetally.operators.broadcasting import MAX_PREFILTER_HASHES_SETTING
from truetally.operators.skew import HOT_KEY_ROWS_SETTING
from truetally.queries import catalog

QUERIES = catalog()
QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
QUERIES_WITH_OUTPUT_DIR = [
    name
    for name in QUERIES
    if "output_dir" in inspect.signature(QUERIES[name]).parameters
]
COLUMNS_FILE = Path(__file__).with_name("query_columns.txt")
EXPECTED_COLUMNS = dict(
    line.split(": ") for line in COLUMNS_FILE.read_text().splitlines()
)
SURROGATE_KEYS = {"spend_id", "alert_id", "log_id"}

# Simulate cluster scale: trigger hot-key handling and stop small test tables from being auto-broadcast.
LARGE_SCALE_CONF = {
    HOT_KEY_ROWS_SETTING: "5",
    MAX_PREFILTER_HASHES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def sound_plans(spark):
    """Fail if any executed plan, including writes, uses an operator that scales poorly.

    Checks for Cartesian products, nested loop joins and Python UDFs.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        count = status_store.executionsCount()
        return (
            status_store.executionsList(count - 1, 1).head().executionId()
            if count
            else -1
        )

    first_execution_id = get_latest_execution_id() + 1
    yield
    executions = map(
        status_store.execution, range(first_execution_id, get_latest_execution_id() + 1)
    )
    plans = [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]
    assert plans and not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", "".join(plans)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_sample_tables(spark, sample_dir, sound_plans, name):
    result = QUERIES[name](spark, sample_dir)
    expected_columns, expected_rows = run_sql(get_reference_sql(name), sample_dir)
    assert expected_rows, "a check that finds nothing proves nothing"
    assert expected_columns in (
        result.columns,
        [column for column in result.columns if column not in SURROGATE_KEYS],
    )
    assert_same_rows(rows(result.select(expected_columns)), expected_rows)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_edge_case_tables(spark, awkward_dir, name):
    with settings(spark, LARGE_SCALE_CONF):
        assert_matches_sql(
            QUERIES[name](spark, awkward_dir), get_reference_sql(name), awkward_dir
        )


@pytest.mark.parametrize("name", QUERIES_WITH_OUTPUT_DIR)
def test_rerun_with_same_output_dir_is_idempotent(spark, awkward_dir, tmp_path, name):
    first_run_rows = rows(QUERIES[name](spark, awkward_dir, output_dir=str(tmp_path)))
    rerun_df = QUERIES[name](spark, awkward_dir, output_dir=str(tmp_path))
    assert_same_rows(rows(rerun_df), first_run_rows)
    assert_matches_sql(rerun_df, get_reference_sql(name), awkward_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    assert ", ".join(map(" ".join, result.dtypes)) == EXPECTED_COLUMNS[name]
    if get_reference_sql(name):
        assert_matches_sql(result, get_reference_sql(name), empty_dir)
    elif name == "forecast_daily_revenue":
        assert {row.forecast_revenue for row in result.collect()} == {0.0}
    elif name == "recommend_channel_budget":
        assert [row.recommended_budget for row in result.collect()] == [0, 0]
    else:
        assert result.isEmpty()


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("daily_roas", lambda row: (row.order_date, row.channel_name)),
        ("staging_to_daily_roas", lambda row: (row.order_date, row.channel_name)),
        ("monthly_revenue", lambda row: (row.channel_name, row.month)),
        ("alert_revenue_context", lambda row: row.alert_date),
        ("qa_stage_summary", lambda row: -row.n),
    ],
)
def test_reports_have_expected_sort_order(spark, sample_dir, name, key):
    sort_keys = list(map(key, QUERIES[name](spark, sample_dir).collect()))
    assert sort_keys == sorted(sort_keys)
