"""Structured Streaming jobs that maintain the same tables as the batch job.

Each job takes streaming DataFrames of raw rows and returns a writer checkpointed in the lake; start it
with :func:`tallyhouse.streaming.runner.start`. No job uses a watermark, because late data must never be dropped.
A lake is written either by these jobs or by the batch job, never both.
"""
