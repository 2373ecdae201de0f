"""Whole jobs: each takes ``(spark, data_dir)`` (a folder of Parquet tables) and returns
a DataFrame.  Jobs that write (prepared tables, models) write under the session's
working folder (see ``stormlens.session.work_dir``)."""
