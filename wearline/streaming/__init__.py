"""Structured Streaming jobs.

Each job stores its checkpoint and tables in one `output_dir` and resumes when rerun with that directory.
By default, a job processes the available input, stops, and returns its main table. Given a trigger
`interval` such as "10 seconds", it runs continuously. Each NAME_sql module defines the expected final
results of module NAME in DuckDB SQL, and the tests compare the two.
"""
