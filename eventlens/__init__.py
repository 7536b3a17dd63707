"""eventlens: log, audit and event-stream analytics as composable Spark DataFrame jobs.

Every operator is a function from DataFrames to a DataFrame, so it composes with
``DataFrame.transform`` and runs unchanged on batch and (where stateless) streaming
input.  Planning, execution and storage are left to Spark.

Sub-packages:

* ``sources``   - readers for raw tables, text files and event tables.
* ``functions`` - column expressions shared by the operators (parsing, hashing, text).
* ``operators`` - the data work: audit, logs, events, backup, search, metrics,
  network and enrichment.
* ``streaming`` - Structured Streaming jobs: exactly-once appends, stateful log
  assembly, running histograms and counts.
* ``plans``     - whole jobs over a folder of tables, one function per job.
"""

__version__ = "0.1.0"
