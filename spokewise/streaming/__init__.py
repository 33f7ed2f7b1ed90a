"""Structured Streaming versions of the ingest jobs.

Each stream applies its micro-batches with `foreachBatch` to the same table
maintenance as the batch jobs. Every apply is an idempotent upsert or
partition replacement decided by the data (archive month, snapshot time,
fetch time), so a micro-batch replayed after a failure or restart from the
checkpoint changes nothing, and the final tables equal the batch jobs' output
whatever the batch sizes.
"""
