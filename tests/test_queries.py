"""Check that each query with reference SQL returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.support import query_duckdb, assert_same_rows
from tillhouse.cli import QUERIES

EXPECTED_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}

# Approximation, ML and tokenization queries, covered by test_estimates and test_access instead.
QUERIES_WITHOUT_SQL = {
    "active_customers_approx",
    "column_profile_approx",
    "customer_segment_clusters",
    "payment_size_quantiles_approx",
    "query_latency_rolling_approx",
    "scientist_tokenized_view",
    "silver_customers_onboarding",
    "transaction_anomaly_model",
}

# Surrogate keys are contiguous except for gaps left by deletes. Maps each query with deletes to
# one whose result still contains the deleted rows.
PRE_DELETE_QUERIES = {"lake_rebuild_from_bronze": "stream_gold_refresh"}

END_TO_END_QUERIES = (
    "fact_incremental_load",
    "daily_batch_run",
    "stream_gold_refresh",
    "gold_star_build",
)

CASES = [(name, "sample") for name in END_TO_END_QUERIES] + [
    (name, "odd") for name in EXPECTED_SQL
]


@pytest.fixture(scope="module")
def folders(sample_folder, odd_folder):
    return {"sample": sample_folder, "odd": odd_folder}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected queries concurrently, since on tiny inputs each leaves most cores idle."""

    def run_query(name, inputs):
        return QUERIES[name](spark, folders[inputs]).toArrow()

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["inputs"])
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "inputs"), CASES)
def test_query_matches_its_sql(results, folders, name, inputs):
    actual = results[name, inputs].result()
    expected = query_duckdb(folders[inputs], EXPECTED_SQL[name])
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
    for surrogate_key in {"fact_money_in_sk", "customer_sk"} & set(actual.column_names):
        pre_delete_query = PRE_DELETE_QUERIES.get(name)
        max_key = (
            query_duckdb(folders[inputs], EXPECTED_SQL[pre_delete_query])
            if pre_delete_query
            else actual
        ).num_rows
        keys = set(actual[surrogate_key].to_pylist())
        assert len(keys) == actual.num_rows and keys <= set(range(1, max_key + 1))


def test_every_query_has_reference_sql_or_is_exempt():
    assert set(QUERIES) - set(EXPECTED_SQL) == QUERIES_WITHOUT_SQL
