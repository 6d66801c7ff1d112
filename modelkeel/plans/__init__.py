"""Named queries that run the library's jobs and operators against a standard set of tables.

Every public function in a ``queries`` module takes a SparkSession and the data directory, and
returns a DataFrame. Any output is written to a new directory under ``spark.checkpoint.dir``.

Queries that can be expressed in SQL have a DuckDB reference file of the same name in the same
directory. The SQL is written independently of the Spark code, and the tests compare their results.
"""
