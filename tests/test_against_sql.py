"""Compare each query with its reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest

from chalkmart.catalog import QUERIES
from chalkmart.operators import lookup
from chalkmart.plain_sql import statement_for
from tests.support import LARGE_DATA_CONF, assert_matches_reference_sql, settings

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if statement_for(query)]


def compare(spark, name, data_dir, planning):
    """Compare a query with its SQL in a new session, so concurrent queries don't share views."""
    session = spark.newSession()
    with settings(session, planning):
        assert_matches_reference_sql(
            QUERIES[name](session, data_dir), QUERIES[name], data_dir
        )


@pytest.fixture(scope="class", params=["sample", "awkward", "empty"])
def comparisons(request, spark, data_root, awkward_dir, empty_dir):
    """Run the selected comparisons on one dataset concurrently, as each is mostly waiting.

    The edge-case tables are planned as if they were large, and every duplicate key in them is
    salted, so that both join strategies are covered.
    """
    data_dir, planning = {
        "sample": (str(data_root / "sf0.01"), {}),
        "awkward": (
            awkward_dir,
            LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "3"},
        ),
        "empty": (empty_dir, {}),
    }[request.param]
    selected = (
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    )
    names = [
        params["name"] for params in selected if params["comparisons"] == request.param
    ]
    force_salting = mock.patch.multiple(
        lookup, _SAMPLED_SHARE=1.0, _HOT_SAMPLED_ROWS=2, _HOT_SHARE_OF_PARTITION=0
    )
    with force_salting, ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            name: pool.submit(compare, spark, name, data_dir, planning)
            for name in names
        }
        pool.shutdown(cancel_futures=True)


class TestQueries:
    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_rows_and_types_match(self, comparisons, name):
        comparisons[name].result()


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.offset(1),
        lambda df: df.union(df.limit(1)),
        lambda df: df.withColumn("students_per_fte", df.students_per_fte * 1.000001),
        lambda df: df.withColumn("school_year", df.school_year.cast("bigint")),
    ],
    ids=["lost row", "repeated row", "wrong value", "wrong type"],
)
def test_comparison_detects_incorrect_results(spark, awkward_dir, spoil):
    query = QUERIES["students_per_fte"]
    with pytest.raises(AssertionError):
        assert_matches_reference_sql(
            spoil(query(spark, awkward_dir)), query, awkward_dir
        )
