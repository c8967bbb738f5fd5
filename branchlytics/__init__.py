"""Spark-native analytics for multi-branch businesses.

The package turns raw operational tables of a ride-hailing service, a library
network and a digital bank into reports, rankings, trends, data-quality findings
and maintained tables.  Every job is a lazy Spark DataFrame plan built from
Spark's own expressions, so Catalyst prunes columns, pushes filters into the
Parquet scan and plans the shuffles.

Layout:

* ``sources``    declared table schemas, readers and writers.
* ``functions``  column expressions: months, exact rates, text cleaning.
* ``operators``  reusable DataFrame -> DataFrame building blocks.
* ``plans``      the ready-made jobs, one function per report.
* ``streaming``  Structured Streaming ingestion of the trip change feed.
"""

__version__ = "0.1.0"
