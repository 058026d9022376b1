"""Data quality checks: raw log profiling, conflict detection and warehouse reconciliation."""
