"""Test that query results are unchanged when a task fails mid-execution and is retried."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from smeltery.llm import queries
from tests.support import assert_rows_equal

QUERIES = [
    queries.language_model_scores,
    queries.token_counts,
    queries.benchmark_contamination,
    queries.substring_dedup,
    queries.warc_round_trip,
    queries.quality_rules,
    queries.near_duplicates,
    queries.packed_pieces,
    queries.quality_scores,
    queries.toxicity_scores,
]


@pytest.mark.parametrize("query", QUERIES)
def test_results_are_independent_of_retries_and_partitioning(
    spark, data_root, monkeypatch, query
):
    flaky_session = spark.newSession()
    read_table = queries.read_table
    flaky_session.conf.set("spark.sql.shuffle.partitions", 3)

    def read_table_with_failure(session, *args):
        df = read_table(session, *args)

        def fail_first_attempt(batches):
            yield from batches
            if (TaskContext.get().partitionId(), TaskContext.get().attemptNumber()) == (
                0,
                0,
            ):
                raise RuntimeError("executor lost")

        return (
            df.repartition(2).mapInArrow(fail_first_attempt, df.schema)
            if session is flaky_session
            else df
        )

    def run_query(session):
        result_df = query(session, data_root / "sf0.001")
        rounded_cols = {
            name: F.round(name, 6)
            for name, dtype in result_df.dtypes
            if dtype == "double"
        }
        return result_df.withColumns(rounded_cols).toArrow()

    monkeypatch.setattr(queries, "read_table", read_table_with_failure)
    with ThreadPoolExecutor(2) as pool:
        assert_rows_equal(*pool.map(run_query, (flaky_session, spark)))
