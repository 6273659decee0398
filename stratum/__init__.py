"""stratum: layered (bronze / silver / gold) analytics jobs on Apache Spark.

The package is organised by what a data team touches:

* ``functions``  - column expressions (decoding, parsing, exact rounding, text rules)
* ``operators``  - DataFrame -> DataFrame building blocks (latest row per key,
  merges, type-2 history, distributed numbering and tiles, validation, checks)
* ``sources``    - reading landed tables, writing layer tables, storage details
* ``streaming``  - incremental file ingest, change merges per micro-batch,
  stateful de-duplication
* ``plans``      - the jobs and reports themselves: trips, commerce, webhooks, intake
"""

__version__ = "0.1.0"
