"""touchdown: launch and landing analytics on Spark.

The library turns raw launch records into analysis-ready tables and
evaluated landing classifiers:

* ``sources``   readers and writers: Parquet tables, JSON response bodies,
  CSV, HTML pages and GeoJSON feature lines.
* ``functions`` column expressions (dates, labels, distances, text).
* ``operators`` DataFrame-to-DataFrame building blocks (latest version per
  key, dimension lookups, gap-free numbering, profiling, spatial joins,
  exact nearest neighbours).
* ``models``    feature scaling, repeatable splits and folds, and
  cross-validated tuning of landing classifiers.
* ``plans``     the named jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` the response feed applied as a restartable stream.
"""

__version__ = "0.1.0"
