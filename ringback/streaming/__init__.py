"""Structured Streaming jobs.

Each job is a function ``job(spark, tables_dir, **options)`` that reads its input as a stream,
incrementally updates a table, and returns that table. The job's folder holds the checkpoint and all
state, so rerunning it with the same folder and options resumes where it stopped. By default a job
stops once it has processed all available input; with ``poll_seconds`` it keeps running.

Late rows are never dropped, so there are no watermarks and state can never be evicted. Spark's
state store therefore holds only per-key aggregates. Event-level state is kept in an ``EventLog``
on shared storage, from which each micro-batch reads only the time ranges around its own
rows.
"""
