"""Predefined jobs that run on a directory of input datasets.

Every job is a function that takes a Spark session and that directory, and returns a DataFrame. Jobs
that write tables take an ``out_dir``, by default a new directory under ``spark.checkpoint.dir``,
and return the data read back from it. Rerunning with the same ``out_dir`` resumes from the state
stored there.

Each module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL, used by the tests.
"""
