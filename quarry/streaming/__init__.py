"""Structured Streaming versions of the profile, word-count and assignment jobs.

Each job reads its raw table as a stream, keeps its running aggregate in Spark's
state store, and publishes results through ``foreachBatch`` into a keyed table whose
versions are recorded in a ``ProgressLog``. A micro-batch that is replayed after a
restart finds its version already recorded and is skipped, so no row is lost or
counted twice. Runs use the available-now trigger: they process everything present
and stop; running the job again continues from the saved checkpoint.
"""
