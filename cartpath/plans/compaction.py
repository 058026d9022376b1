"""Compact the small files produced by frequent appends."""

from datetime import date

from cartpath.schema import Table
from cartpath.sources.store import Transaction

MAX_FOLDERS_PER_DAY = 24


def compact_partitions(
    txn: Transaction, table: Table, max_folders: int = MAX_FOLDERS_PER_DAY
) -> set[date]:
    """Rewrite each date partition that spans more than `max_folders` folders, and return the compacted dates."""
    if not table.day_column:
        return set()
    fragmented_days = {
        day for day in txn.days(table) if len(txn.folders(table, [day])) > max_folders
    }
    if fragmented_days:
        txn.replace_days(table, txn.read(table, fragmented_days), fragmented_days)
    return fragmented_days


def compact_table(
    txn: Transaction, table: Table, max_folders: int = MAX_FOLDERS_PER_DAY
) -> None:
    """Rewrite an unpartitioned table in full if it spans more than `max_folders` folders."""
    if len(txn.folders(table)) > max_folders:
        txn.replace(table, txn.read(table))
