"""Whole jobs over a folder of tables: each function takes (spark, data_dir, **parameters).

A job reads the raw tables it needs from ``data_dir`` (``<name>.parquet`` each), composes
operators, writes the outputs the job is responsible for below the session's
checkpoint folder, and returns its result as a DataFrame.
"""
