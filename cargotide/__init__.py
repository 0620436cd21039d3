"""Streaming and batch backfill Spark jobs that match truck supply with transport demand."""
