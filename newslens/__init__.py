"""newslens: news-article and social-popularity analytics as Spark DataFrame jobs.

The package turns an article table (titles, headlines, topics, dates and sentiment
scores), a wide per-platform popularity series table and a poll log into word
frequencies, co-occurrence matrices, sentiment and popularity summaries, data
quality reports and streaming views.  Every operator is a function from DataFrames
to a DataFrame built from Spark's built-in expressions, so Catalyst plans it and
the work is spread over the cluster.

Layout:
    sources    readers for the article, feedback and poll tables (Parquet or CSV)
    functions  Column expressions: tokenising, score parsing, platform names
    operators  DataFrame -> DataFrame analytics
    plans      whole jobs over a dataset folder: reports, ingest, merges
    streaming  Structured Streaming versions of the incremental jobs
"""

import sys

from pyspark import cloudpickle

from newslens.config import PLATFORMS, SLICES, TRACKED_TOPICS

# The few Python task functions (NFC normalisation, co-occurrence kernels,
# PageRank) are shipped to executors by value, so Python workers run them
# without this package being installed or on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["PLATFORMS", "SLICES", "TRACKED_TOPICS"]
