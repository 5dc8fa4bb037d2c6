"""The jobs, one module per input domain. Every public job takes
``(spark, base)`` where ``base`` is the folder holding the input tables, and
returns a DataFrame. Where a job's result can be stated in plain SQL, the module
holds that SQL beside the job as ``<JOB>_SQL`` (DuckDB dialect, with the input
tables as views under their own names); the tests compare the two."""
