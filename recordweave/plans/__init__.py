"""Named jobs. Each is a function ``(spark, base_dir, **params) -> DataFrame`` that reads
its input tables as ``<base_dir>/<table>.parquet``; jobs with a SQL statement of their
result keep it beside them as a module constant."""
