"""Ingest CSV exports of the event log, which have varying schemas and contain malformed lines.

Spark's CSV reader maps columns by position, so it cannot read these files together. They are read as
text instead, split across tasks as usual, and each line is parsed using its own file's header.
"""

from collections.abc import Sequence
from urllib.parse import unquote, unquote_plus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    replace,
    sequence,
    transform,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

from cartpath.functions.csv_fields import as_text, parse_as_type, split_fields
from cartpath.functions.numbers import total
from cartpath.operators.joins import union_by_name
from cartpath.schema import EVENT_COLUMNS, EVENT_FIELDS
from cartpath.sources import files
from cartpath.sources.literals import create_local_dataframe
from cartpath.sources.scratch import materialize_with_totals

# Possible validation results for a line.
ACCEPTED, WRONG_SHAPE, BAD_VALUE = VERDICTS = ("accepted", "wrong_shape", "bad_value")

REQUIRED_COLUMNS = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "price",
    "user_id",
)
EXPORT_FILE_GLOB = "*.csv*"
LINES_PER_PART = 500_000
MAX_BROADCAST_FILES = 200_000


def list_export_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the exports in a folder without opening the files."""
    if partition_names := files.list_matching_names(spark, f"{folder}/export=*"):
        encoded_names = (
            name.removeprefix("export=").removeprefix("__HIVE_DEFAULT_PARTITION__")
            for name in partition_names
        )
        return sorted(unquote_plus(unquote(name)) for name in encoded_names)
    # Exclude hidden files, which Spark does not read.
    return [
        name
        for name in files.list_matching_names(spark, f"{folder}/{EXPORT_FILE_GLOB}")
        if not name.startswith(("_", "."))
    ]


def read_exports(
    spark: SparkSession, folder: str, export_names: Sequence[str] | None = None
) -> DataFrame:
    """Parse each non-empty export line into the nine typed event columns and a validation `verdict`.

    Reads all exports in the folder unless `export_names` is given. Columns are matched by exact name:
    unknown columns are ignored and missing ones are null. A line is `WRONG_SHAPE` if it has an unclosed
    quote or its field count differs from the header's, and `BAD_VALUE` if a required value is missing or
    cannot be parsed. Header lines are never accepted because their `event_time` is not a valid timestamp.
    """
    lines = _read_lines(spark, folder)
    if export_names is not None:
        lines = lines.filter(url_decode("encoded_name").isin(list(export_names)))
    lines = (
        lines.select("path", "line_text")
        .filter(col("line_text") != "")
        .join(_parse_headers(lines), "path")
    )
    fields = col("fields")
    lines = lines.withColumn("fields", split_fields(col("line_text")))
    lines = lines.withColumns(
        {name: as_text(get(fields, col(f"{name}_index"))) for name in EVENT_COLUMNS}
    )
    lines = lines.withColumns(
        {
            field.name: parse_as_type(col(field.name), field.type)
            for field in EVENT_FIELDS
        }
    )

    is_well_formed = fields.isNotNull() & (array_size(fields) == col("n_fields"))
    has_required_values = least(*(col(name).isNotNull() for name in REQUIRED_COLUMNS))
    verdict = (
        when(is_well_formed & has_required_values, ACCEPTED)
        .when(is_well_formed, BAD_VALUE)
        .otherwise(WRONG_SHAPE)
    )
    # The explode blocks predicate pushdown. A pushed-down filter on the verdict would parse each line many times.
    return lines.withColumn("verdict", explode(array(verdict))).select(
        "file_name",
        "path",
        "verdict",
        when(col("verdict") != ACCEPTED, col("line_text")).alias("line_text"),
        (col("line_text") == col("header")).alias("equals_header"),
        *EVENT_COLUMNS,
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the distinct rejected lines per file, with their rejection reason and occurrence count."""
    rejected = _count_lines(
        lines.filter(col("verdict") != ACCEPTED), "verdict", "line_text"
    )
    return rejected.filter(col("n_lines") > 0).withColumnRenamed("verdict", "reason")


def file_audit(lines: DataFrame) -> DataFrame:
    """Count non-header lines by verdict: one row per file, plus a grand total row with a null `file_name`."""
    counts = _count_lines(lines, "verdict")
    exploded_counts = counts.withColumn(
        "file_name", explode(array("file_name", lit(None)))
    )
    total_row = create_local_dataframe(
        lines.sparkSession, [(None,)], "file_name string"
    )
    verdict_aggs = (
        total(when(col("verdict") == verdict, col("n_lines"))).alias(f"n_{verdict}")
        for verdict in VERDICTS
    )
    return (
        union_by_name((exploded_counts, total_row))
        .groupBy("file_name")
        .agg(total("n_lines").alias("n_lines"), *verdict_aggs)
    )


def unpack_exports(
    archive: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write archived lines to a new folder as text files that `read_exports` can read.

    Large exports are split into parts to parallelize the write. Each part starts with the export's header.
    """
    export_stats = archive.groupBy("file_name").agg(
        F.min("line_id").alias("header_id"),
        ceil(count("*") / lines_per_part).alias("n_parts"),
    )
    all_parts = sequence(lit(0), col("n_parts") - 1)
    hashed_part = array(pmod(xxhash64("line_id"), col("n_parts")))
    (
        archive.join(_broadcast_if_few_files(export_stats), "file_name")
        .select(
            url_encode("file_name").alias("export"),
            explode(
                when(col("line_id") == col("header_id"), all_parts).otherwise(
                    hashed_part
                )
            ).alias("part"),
            "line_id",
            "line_text",
        )
        .repartition("export", "part")
        .sortWithinPartitions("export", "part", "line_id")
        .drop("line_id")
        .write.partitionBy("export", "part")
        .option("maxRecordsPerFile", 0)
        .text(folder)
    )


def _read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines from unpacked exports, falling back to the folder's `*.csv` files, which may be compressed."""
    if files.list_matching_names(spark, f"{folder}/export=*", last=1):
        lines = spark.read.schema("line_text string, export string, part bigint").text(
            folder, lineSep="\n"
        )
        encoded_name = coalesce("export", lit(""))
    else:
        lines = spark.read.schema("line_text string").text(
            folder, pathGlobFilter=EXPORT_FILE_GLOB
        )
        encoded_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    return lines.select(
        "line_text",
        encoded_name.alias("encoded_name"),
        col("_metadata.file_path").alias("path"),
        (col("_metadata.file_block_start") == 0).alias("in_first_split"),
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header, field count and event column indexes (-1 for missing columns)."""
    # Each file has a single name. Using `collect_set` for it lets Spark use hash-based rather than sort aggregation.
    headers = (
        lines.filter("in_first_split")
        .withColumn("read_order", monotonically_increasing_id())
        .groupBy("path")
        .agg(
            min_by("line_text", "read_order").alias("header"),
            collect_set("encoded_name").alias("file_names"),
        )
        .withColumn("names", transform(split_fields(col("header")), as_text))
    )
    layouts = headers.select(
        "path",
        url_decode(col("file_names")[0]).alias("file_name"),
        "header",
        array_size("names").alias("n_fields"),
        *(
            (array_position("names", name) - 1).cast("int").alias(f"{name}_index")
            for name in EVENT_COLUMNS
        ),
    )
    return _broadcast_if_few_files(layouts)


def _broadcast_if_few_files(df: DataFrame) -> DataFrame:
    """Materialize per-file rows and broadcast them if small. Otherwise the join shuffles and AQE handles skew."""
    df, totals = materialize_with_totals(df, n_files=count("*"))
    return broadcast(df) if totals["n_files"] <= MAX_BROADCAST_FILES else df


def _count_lines(lines: DataFrame, *keys: str) -> DataFrame:
    """Count lines by file and `keys`. The header is excluded, but any repeats of it are counted."""
    counts_by_path = lines.groupBy("file_name", "path", "equals_header", *keys).count()
    non_header_count = col("count") - col("equals_header").cast("int")
    return counts_by_path.groupBy("file_name", *keys).agg(
        F.sum(non_header_count).alias("n_lines")
    )
