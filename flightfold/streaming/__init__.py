"""Structured Streaming versions of the batch jobs.

Each ``start_*`` function takes streaming DataFrames and a warehouse and returns the running query.
Late data is never dropped, so results do not depend on arrival order, batching or restarts.
Each ``stream_*`` function runs a query on a trial branch of the current tables in a folder until
all available data is processed, then returns the stored output.
"""
