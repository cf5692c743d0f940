"""tidemill: batch and streaming data jobs written as Spark DataFrame plans.

Subpackages:

- ``sources``   readers and writers (files, folders of logs, topics, JDBC)
- ``functions`` column expressions shared by the jobs (safe casts, parsing)
- ``operators`` DataFrame -> DataFrame building blocks (windows, joins, keyed
  changes, audits, ledger replay, descriptive statistics)
- ``streaming`` Structured Streaming jobs and sinks
- ``plans``     the end-to-end jobs built from the pieces above
"""

__version__ = "0.1.0"
