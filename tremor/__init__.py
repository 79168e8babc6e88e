"""tremor: seismic event ingestion and monitoring analytics on Apache Spark.

The package lands earthquake feed snapshots and topic messages into an
insert-only event table, and computes the monitoring dashboard's results
(look-back windows, grid swarms, KPIs, histograms, recent events, map
attributes) as Spark DataFrame plans, in batch and as Structured Streaming
jobs.

Layout:

* ``functions``  Column expressions (time parsing, grid cells, rounding, display).
* ``sources``    Readers and writers: tables, landed feed files, topic records,
                 the partitioned event store and its JDBC form.
* ``operators``  DataFrame -> DataFrame building blocks.
* ``plans``      Named batch jobs over a folder of tables.
* ``streaming``  Checkpointed Structured Streaming jobs.
"""

__version__ = "0.1.0"
