"""Input schemas and readers. Each input is a Parquet file or folder named `<name>.parquet` in the data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartpath.schema import EVENT_FIELDS, Field, Table, fields

# The raw event log: typed, but not cleaned.
STORE_EVENTS = Table("store_events", EVENT_FIELDS)

# New, late-arriving and redelivered events from the collector, received after the log's cutoff.
EVENT_FEED = Table(
    "event_feed", (*fields("feed_id received_at"), *EVENT_FIELDS), key=("feed_id",)
)

# Archived CSV exports, one row per line. The row with the lowest line_id in each file is the header.
EXPORT_LINES = Table(
    "export_lines",
    (Field("line_id", "bigint"), *fields("file_name line_text")),
    key=("line_id",),
)

# Filters that analysts saved for the funnel page. A null or empty condition matches any value.
FUNNEL_FILTERS = Table(
    "funnel_filters",
    (
        Field("filter_id", "bigint"),
        *fields("category_code brand price_band"),
        Field("start_date", "date"),
        Field("end_date", "date"),
    ),
    key=("filter_id",),
)

# A/B test definitions. A null or empty category_code means site-wide, and a null ends_at means still running.
EXPERIMENTS = Table(
    "experiments",
    (
        Field("experiment_id", "bigint"),
        Field("kind", "string"),
        *fields("category_code"),
        Field("starts_at", "timestamp_ntz"),
        Field("ends_at", "timestamp_ntz"),
        Field("control_share", "double"),
    ),
    key=("experiment_id",),
)

# Log of user assignments to experiment arms, including duplicate and conflicting assignments.
EXPERIMENT_ASSIGNMENTS = Table(
    "experiment_assignments",
    (
        Field("assignment_id", "bigint"),
        Field("experiment_id", "bigint"),
        *fields("user_id"),
        Field("arm", "string"),
        Field("assigned_at", "timestamp_ntz"),
    ),
    key=("assignment_id",),
)

INPUTS = (
    STORE_EVENTS,
    EVENT_FEED,
    EXPORT_LINES,
    FUNNEL_FILTERS,
    EXPERIMENTS,
    EXPERIMENT_ASSIGNMENTS,
)


def read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read Parquet with the table's declared schema to avoid a schema inference job."""
    return spark.read.schema(table.ddl).parquet(path)


def read_input(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return read_parquet(spark, f"{data_dir}/{table.name}.parquet", table)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `path`, with at most `max_files` per micro-batch.

    Overrides `maxFileAge` because by default Spark silently skips files over a week older than the newest one.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "1000000d")
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(path)
