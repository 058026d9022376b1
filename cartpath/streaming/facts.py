"""Ingest events into the fact table exactly once, including late and duplicate deliveries."""

from cartpath.plans.incremental import merge_deliveries
from cartpath.schema import FACT_EVENTS
from cartpath.sources.store import Transaction
from cartpath.streaming.runner import MicroBatch, FeedJob


def ingest_batch(draft: Transaction, batch: MicroBatch) -> dict[str, int]:
    """Merge a batch into the fact table. In a built warehouse, also update derived tables in the same transaction."""
    return {
        "rows_read": batch.rows.count(),
        "rows_written": merge_deliveries(draft, batch.rows).n_rows,
    }


FACT_INGEST_JOB = FeedJob("fact_ingest", ingest_batch, (FACT_EVENTS,))
