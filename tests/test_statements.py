"""Check that every plan with reference SQL returns the same rows as that query in DuckDB."""

import inspect
import shutil

import pytest

from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_reference_sql,
    rows,
    settings,
    run_checks_concurrently,
)
from threadtone.plans import presets, registry
from threadtone.plans.statements import has_statement

# These three reference queries assume preset parameters.
PLANS = registry.PLANS | {
    "ingest_documents": presets.ingest_at_period_end,
    "dashboard_snapshot": presets.featured_snapshot,
    "filtered_comments": presets.featured_criticism,
}
PLANS_WITH_REFERENCE_SQL = [name for name in PLANS if has_statement(name)]
# These plans assume an empty or not yet analysed table.
EMPTY_STATE_PLANS = {"first_run_backfill", "stream_documents", "apply_analysis"}
STATEFUL_PLANS = [
    name
    for name in PLANS_WITH_REFERENCE_SQL
    if "state_dir" in inspect.signature(PLANS[name]).parameters
    and name not in EMPTY_STATE_PLANS
]


@pytest.fixture(scope="module")
def compare(spark):
    """Return a function that runs the SQL comparisons for the selected tests using a fixture."""

    def compare_plans(request, data_dir: str, state_dir_factory=None) -> dict:
        def compare_plan(name: str) -> None:
            state_args = [state_dir_factory(name)] if state_dir_factory else []
            assert_matches_reference_sql(
                PLANS[name](spark, data_dir, *state_args), name, data_dir
            )

        return run_checks_concurrently(request, compare_plan)

    return compare_plans


@pytest.fixture(scope="module")
def on_awkward_rows(request, compare, awkward_dir):
    return compare(request, awkward_dir)


@pytest.fixture(scope="module")
def on_sample_tables(request, compare, samples):
    return compare(request, str(samples / "sf0.01"))


@pytest.fixture(scope="module")
def on_empty_tables(request, compare, empty_dir):
    return compare(request, empty_dir)


@pytest.fixture(scope="module")
def without_broadcasts(request, compare, spark, awkward_dir):
    with settings(spark, LARGE_DATA_CONF):
        return compare(request, awkward_dir)


@pytest.fixture(scope="module")
def on_the_written_table(request, compare, spark, awkward_dir, tmp_path_factory):
    state_root = tmp_path_factory.mktemp("states")
    analysed_dir = state_root / "analysed"
    PLANS["analyse_comments"](spark, awkward_dir, analysed_dir)
    return compare(
        request,
        awkward_dir,
        lambda name: shutil.copytree(analysed_dir, state_root / name),
    )


@pytest.mark.parametrize("name", PLANS_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_edge_cases(on_awkward_rows, name):
    on_awkward_rows[name].result()


@pytest.mark.parametrize("name", PLANS_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_sample_tables(on_sample_tables, name):
    on_sample_tables[name].result()


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", PLANS_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", PLANS_WITH_REFERENCE_SQL)
def test_matches_reference_sql_without_broadcasts(without_broadcasts, name):
    without_broadcasts[name].result()


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", STATEFUL_PLANS)
def test_matches_reference_sql_on_persisted_table(on_the_written_table, name):
    on_the_written_table[name].result()


@pytest.mark.exhaustive
@pytest.mark.parametrize(
    "name", [name for name in PLANS if name not in PLANS_WITH_REFERENCE_SQL]
)
def test_plans_without_reference_sql_handle_empty_tables(spark, empty_dir, name):
    expected = [("total", None, None, 0, 0)] if name == "approx_audience" else []
    assert rows(PLANS[name](spark, empty_dir)) == expected


def test_comparison_detects_small_numeric_difference(spark, awkward_dir):
    profile_df = PLANS["label_profile"](spark, awkward_dir)
    perturbed_df = profile_df.withColumn("avg_score", profile_df.avg_score + 1e-7)
    with pytest.raises(AssertionError):
        assert_matches_reference_sql(perturbed_df, "label_profile", awkward_dir)
