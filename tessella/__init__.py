"""tessella: sparse matrix products and the record jobs around them, as Spark plans.

A matrix is a DataFrame of coordinate entries ``(i, j, value)``: one row per
stored entry, missing cells meaning zero. Every operator here is a
``DataFrame -> DataFrame`` function built from DataFrame and SQL expressions,
so Catalyst plans it and the executors run it; Python only assembles plans.

Subpackages:

* ``functions``  column expressions: strict and lenient field parsing, line formats
* ``sources``    table loading, text scans, sinks and staging
* ``operators``  matrix products, skew-aware joins, record joins, aggregates, sketches
* ``plans``      whole jobs over a folder of tables (what a data team schedules)
* ``streaming``  Structured Streaming versions of the ingest, join and product jobs
"""

__version__ = "0.1.0"
