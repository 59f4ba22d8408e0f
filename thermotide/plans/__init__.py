"""Expose each job as a named query over a data directory: `query(spark, data_dir) -> DataFrame`.

A query only selects tables and arguments; the logic lives in the other packages. Jobs write any
output to a new directory under `spark.checkpoint.dir` and never modify the data directory. Queries
that can be expressed in plain SQL have a reference `<name>.sql` alongside them; see `catalog`.
"""
