"""Named jobs over a folder of catalogue tables.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame; jobs with
side effects (snapshots, table loads, streams) perform them before returning
what they wrote, read back.
"""
