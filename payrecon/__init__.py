"""Payment reconciliation and ledger analytics on Spark.

Every job takes and returns DataFrames.  Modules:

- ``sources``   reading the stored tables and parsing raw JSON traffic; table sinks
- ``functions`` column expressions (money, times, text) used across jobs
- ``operators`` reusable relational building blocks (attempts, keyed updates, lookups)
- ``plans``     the business jobs: dispatch queue, lifecycle, write-back, ledger, POS, extracts, reports
- ``streaming`` Structured Streaming versions of the continuous jobs
"""

DEFAULT_AS_OF = "2025-04-01T00:00:00Z"
