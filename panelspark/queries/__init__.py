"""Job entry points that run on a folder of staged tables.

Every public function in this package takes `(spark, data_dir)` and returns a DataFrame. Jobs write
any output to a new folder under `spark.checkpoint.dir`; to set the folder or any other parameter,
call the underlying function in `panelspark.plans`. The `sql` folder contains DuckDB SQL reference
implementations that the tests compare the results against.
"""
