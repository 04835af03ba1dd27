"""Named jobs. Each public function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is the folder holding the tables as ``<name>.parquet``.
"""
