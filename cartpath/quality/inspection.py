"""Data profiling report for reviewing a raw log before building the warehouse."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from cartpath.plans.concurrency import run_concurrently
from cartpath.quality import profile
from cartpath.schema import Table
from cartpath.sources import files
from cartpath.sources.scratch import materialize
from cartpath.sources.store import TableStore

log = logging.getLogger(__name__)

# The report lists this many event types and rolls the rest into one row; the stored table has all of them.
LISTED_EVENT_TYPES = 50


def inspect_log(raw: DataFrame, report: TableStore) -> DataFrame:
    """Profile a raw log, write the results as tables and a Markdown report, and return the summary.

    The store's `page` marker holds the filename of the latest report.
    """

    def write_profile(name: str, df: DataFrame) -> DataFrame:
        return txn.replace(Table.shaped_like(name, df), df).rows

    with report.change() as txn:
        row_stats, columns, event_types, sample = run_concurrently(
            report.spark,
            lambda: materialize(profile.row_profile(raw)),
            lambda: write_profile("column_profile", profile.column_profile(raw)),
            lambda: write_profile("event_types", profile.event_type_profile(raw)),
            lambda: write_profile("category_sample", profile.category_sample(raw)),
        )
        summary = write_profile("log_summary", profile.log_summary(row_stats, columns))
        txn.marks["page"] = f"inspection-{datetime.now(UTC):%Y%m%d-%H%M%S-%f}.md"
        path = f"{report.root}/{txn.marks['page']}"
        files.create_text(
            report.spark, path, _render_page(summary, columns, event_types, sample)
        )
    log.info("wrote %s", path)
    return summary


def _render_page(
    summary: DataFrame, columns: DataFrame, event_types: DataFrame, sample: DataFrame
) -> str:
    top_types = event_types.orderBy(desc("n_rows"), "event_type").take(
        LISTED_EVENT_TYPES
    )
    stats = summary.first()
    if n_unlisted := stats.total_rows - sum(row.n_rows for row in top_types):
        others_label = f"{event_types.count() - len(top_types)} others, listed in the table event_types"
        top_types.append(
            (
                others_label,
                n_unlisted,
                round(100 * n_unlisted / stats.total_rows, 3),
                "",
            )
        )
    sections = {
        "Summary": _render_markdown_table(("figure", "value"), stats.asDict().items()),
        "Columns": _render_markdown_table(
            columns.columns,
            sorted(columns.collect(), key=lambda column: column.ordinal),
        ),
        "Most frequent event types": _render_markdown_table(
            event_types.columns, top_types
        ),
        "Some category codes": _render_markdown_table(
            sample.columns, sorted(sample.collect())
        ),
    }
    return "# Raw log inspection\n" + "".join(
        f"\n## {title}\n\n{table}\n" for title, table in sections.items()
    )


def _render_markdown_table(header, rows) -> str:
    def format_row(cells) -> str:
        return (
            "| "
            + " | ".join(
                str(cell).replace("|", r"\|").replace("\n", r"\n") for cell in cells
            )
            + " |"
        )

    return "\n".join(
        [format_row(header), format_row(["---"] * len(header)), *map(format_row, rows)]
    )
