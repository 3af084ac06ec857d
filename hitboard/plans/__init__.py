"""Predefined jobs over a directory of tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A plan connects input tables to library functions. Its docstring describes the behavior with default
keyword arguments. Plans that write output also take a ``folder``, which defaults to a new directory
under ``spark.checkpoint.dir``. Rerunning with the same folder overwrites a report or an export, while
a loader or a stream resumes the previous run on the same input. To process new input, use the loader
or stream class directly.

Where a plan can be expressed in SQL, a constant next to it holds a reference query in DuckDB's
dialect, written for clarity rather than scale. The tests compare the two results.
"""
