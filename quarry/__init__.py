"""quarry: batch and streaming jobs for number profiling, corpus word statistics and
weighted k-median-style clustering, written as Spark DataFrame plans.

Layout:
    functions/  column expressions (tokenizer rule, number grammar, distances, hashing)
    sources/    readers for the raw tables and text files, plus the progress log
    operators/  DataFrame -> DataFrame building blocks
    plans/      whole jobs over a folder of tables, writing their result tables
    streaming/  Structured Streaming versions of the profile, word-count and
                assignment jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
