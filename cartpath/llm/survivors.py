"""Apply deduplication results to the source documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, count, count_if, min_by, struct

from cartpath.operators.joins import KeyFilter


def filter_and_deduplicate(
    docs: DataFrame, decisions: DataFrame, **key_exprs: Column
) -> DataFrame:
    """Return the rows of `docs` that are marked `kept` in `decisions` or have no match there, preserving all columns.

    Each keyword maps a join key in `decisions` to the expression that computes it from `docs`. If several rows share
    a key and any is marked `kept`, one row with the smallest text is retained. Only rejected or duplicated keys are
    joined to the documents.
    """
    join_keys = list(key_exprs)
    key_stats = decisions.groupBy(*join_keys).agg(
        bool_or("kept").alias("stays"), count("*").alias("n_rows")
    )
    affected_keys = KeyFilter(
        key_stats.filter("not stays or n_rows > 1"),
        join_keys,
        n_repeated=count_if("stays"),
    )
    rows = docs.select(
        struct("*").alias("row"),
        *(expr.alias(name) for name, expr in key_exprs.items())
    )
    result = affected_keys.others(rows)
    if affected_keys.totals["n_repeated"]:
        duplicates = KeyFilter(affected_keys.rows.filter("stays"), join_keys).matching(
            rows
        )
        result = result.unionByName(
            duplicates.groupBy(*join_keys).agg(
                min_by("row", struct("row.text")).alias("row")
            )
        )
    return result.select("row.*")
