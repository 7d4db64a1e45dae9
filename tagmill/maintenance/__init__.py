"""Batch jobs that backfill, repair, compact and replay the warehouse tables."""
