"""quarry: everyday table work as Spark jobs.

Plain functions over Spark DataFrames: reading and cleaning delimited and
Parquet tables, ingesting file uploads, profiling, filtering, joining,
grouping, ranking and exact statistics, per-key sequence, interval and graph
analysis, and an MLlib pipeline for training and batch or streaming scoring
of a classifier.

Layout:

* ``quarry.functions`` - Column expressions (price parsing, list splitting,
  file-name sanitizing, ...).
* ``quarry.sources`` - readers and writers: tables, delimited text, the file
  store.
* ``quarry.operators`` - DataFrame -> DataFrame operators (joins, aggregates,
  windows, ordering, sequences, graphs, UDF surface).
* ``quarry.ml`` - correlation-based feature selection, seeded split, random
  forest training, persistence and scoring.
* ``quarry.plans`` - the jobs: each reads named tables from a folder and
  returns the result DataFrame.
* ``quarry.streaming`` - Structured Streaming versions of the ingest and
  scoring jobs.

Functions of this package that run inside tasks are pickled by value, so the
package does not have to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python functions of this package that run inside tasks (pandas UDFs) are
# shipped with the job by value, so executors need PySpark, pandas and
# PyArrow but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
