"""Report and job entry points. Each takes ``(spark, data_dir, settings)`` and returns a DataFrame.

``data_dir`` is a published warehouse or a directory of input tables named ``<table>.parquet``. It is never modified.
Reports read stored tables where available and derive the rest from bronze. Jobs do a dry run in a scratch
warehouse seeded with the input tables and return the output published there.
"""
