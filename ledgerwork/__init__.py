"""ledgerwork: record and ledger analytics as Spark DataFrame jobs.

Sub-packages:

* ``functions`` - column expressions (field splitting, strict number parsing,
  big-endian byte codecs, keys).
* ``sources`` - readers and writers: source tables, text and CSV files,
  versioned table folders and the job workspace.
* ``operators`` - DataFrame-to-DataFrame building blocks (cell snapshots,
  reconciliation, transfer netting, sketches, graph components, ordering).
* ``plans`` - the named jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
