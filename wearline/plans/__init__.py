"""Batch jobs. Each takes a SparkSession and its input locations and returns a DataFrame.

Jobs that write tables or models also take `output_dir`, which defaults to a new directory under
spark.checkpoint.dir. Each NAME_sql module reimplements the jobs of module NAME in DuckDB SQL, and the
tests compare the two implementations.
"""
