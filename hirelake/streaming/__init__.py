"""Structured Streaming forms of the ingest and load jobs.

All micro-batch sinks here are idempotent: each attempt at a batch writes
its outputs to new folders named after the batch id and commits them last;
readers use one committed attempt per batch. With the query's checkpoint,
which records finished batches, a restart neither skips nor repeats a
batch's effect, and nothing is overwritten or deleted.
"""
