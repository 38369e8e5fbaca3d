"""Streaming jobs that incrementally update stored results as files arrive.

Each pipeline has a `start_...` function that takes a streaming DataFrame and an output path and
returns the running query, plus a job that processes all available files in a data directory and
returns the result. Restarting with the same output path resumes from the checkpoint.

No query sets a watermark. Carts are entered weeks late and some are dated decades ahead, so any
watermark would drop valid records. State is kept in stored tables instead of Spark's state store,
where it could never be evicted.
"""
