"""Check that task retries do not change the results of operators that write files, number rows or accumulate totals."""

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from cartpath.llm import queries
from tests.compare import assert_same_rows


def fail_first_task_attempts(monkeypatch, marker_file: Path) -> None:
    """Simulate executor loss by failing each mapInArrow task's first attempt after it has produced all its output."""
    original_map_in_arrow = DataFrame.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                marker_file.touch()
                raise InterruptedError

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(DataFrame, "mapInArrow", flaky_map_in_arrow)


@pytest.mark.usefixtures("tokenizer_dir")
@pytest.mark.parametrize(
    "query",
    [
        queries.archive_round_trip,
        queries.token_store_round_trip,
        queries.lattice_scores,
        queries.near_copy_groups,
        queries.quality_scores,
        queries.mixture_rates,
    ],
)
def test_task_retries_do_not_change_results(
    spark, sample_dir, monkeypatch, tmp_path, query
):
    smallest_sample_dir = str(Path(sample_dir).with_name("sf0.001"))
    expected = query(spark, smallest_sample_dir).drop("posteriors").collect()
    fail_first_task_attempts(monkeypatch, tmp_path / "lost")
    assert_same_rows(query(spark, smallest_sample_dir).drop("posteriors"), expected)
    assert expected and (tmp_path / "lost").exists()
