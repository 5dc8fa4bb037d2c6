"""cobble: analytics jobs on Spark DataFrames.

Raw tables and text lines go in; cleaned tables, reports, evaluated models and
recommendations come out. Every job is a function that takes a SparkSession and
the folder holding the input tables and returns a DataFrame, so Catalyst plans
the whole job and nothing passes through the Spark driver but bounded scalars.

Subpackages:
    sources    readers and writers: Parquet tables, text lines, CSV, JSON, Avro,
               LIBSVM, JDBC
    functions  column expressions: lenient parsing, keyword categories, hashing
    operators  reusable DataFrame operators: deduplication, keyed sampling,
               ranking, statistics, ordered folds, set operations
    models     feature pipelines, models and evaluation metrics on MLlib
    plans      the jobs themselves, one module per input domain
    streaming  Structured Streaming jobs
"""

__version__ = "0.1.0"
