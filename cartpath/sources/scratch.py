"""Materialize intermediate results in the cluster's shared checkpoint folder, so they survive executor loss."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cartpath.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to the Spark warehouse folder, which executors also share."""
    return (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch folder that is deleted when the application exits."""
    return files.create_temporary_folder(
        spark, get_shared_folder(spark), f"cartpath-{label}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and return a DataFrame backed by the written files.

    This truncates the lineage, lets downstream steps reuse the result, and gives the planner accurate size
    statistics, so that it broadcasts the result only if it is small.
    """
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession, "rows"))


def materialize_with_totals(
    rows: DataFrame, **totals: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and compute the given global aggregates in the same pass."""
    observed_df, observation = _attach_observation(rows, totals)
    return materialize(observed_df), observation.get


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` and delete the files on context exit, so long-running jobs do not accumulate them."""
    with files.temporary_folder(
        rows.sparkSession, get_shared_folder(rows.sparkSession), "cartpath-rows"
    ) as folder:
        yield _write_and_read_back(rows, folder)


class Workspace(ExitStack):
    """Manages a job's materialized DataFrames, deleting each one's files on release or on context exit."""

    def __init__(self) -> None:
        super().__init__()
        self._scopes: dict[DataFrame, ExitStack] = {}

    def write(self, rows: DataFrame) -> DataFrame:
        scope = self.enter_context(ExitStack())
        df = scope.enter_context(materialized(rows))
        self._scopes[df] = scope
        return df

    def write_with_totals(
        self, rows: DataFrame, **totals: Column
    ) -> tuple[DataFrame, dict]:
        observed_df, observation = _attach_observation(rows, totals)
        return self.write(observed_df), observation.get

    def release(self, *dfs: DataFrame) -> None:
        """Delete the files of workspace DataFrames that will not be read again, such as a previous iteration's."""
        for df in dfs:
            self._scopes.pop(df).close()


def read_in_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Re-read a materialized DataFrame in another Spark session.

    Useful because a stateful stream's session has few shuffle partitions and no adaptive query execution.
    """
    return spark.read.schema(df.schema).parquet(
        *{unquote(path.rpartition("/")[0]) for path in df.inputFiles()}
    )


def _attach_observation(
    rows: DataFrame, totals: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        rows.observe(observation, *(expr.alias(name) for name, expr in totals.items())),
        observation,
    )


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/data")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/data")
