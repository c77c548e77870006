"""shoresh: a lexicon of letters and word roots, and the accounts that browse and edit it, on Spark.

The package is a set of DataFrame-to-DataFrame operators (``shoresh.operators``), column
functions (``shoresh.functions``), readers and a versioned JSON-lines table store
(``shoresh.sources``), named batch jobs over the stored tables (``shoresh.plans``) and
Structured Streaming jobs over the request logs (``shoresh.streaming``).
"""

__version__ = "0.1.0"
