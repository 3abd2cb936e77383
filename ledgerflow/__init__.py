"""Card-payment settlement and trade-ledger analytics as Spark DataFrame jobs.

Sub-packages:

* ``sources``   -- declared-schema readers for the domain tables and the JSON trade wire format.
* ``functions`` -- column expressions: exact money arithmetic, date parsing, card masking, ordering.
* ``operators`` -- DataFrame -> DataFrame building blocks (pricing, lots, statements, history, ...).
* ``plans``     -- whole jobs and named queries taking ``(spark, tables_dir)``.
* ``streaming`` -- Structured Streaming versions of the jobs that react to arriving rows.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
