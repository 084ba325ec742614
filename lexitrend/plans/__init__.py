"""Jobs: each reads its tables by path and returns the query result as a DataFrame.

Every job here takes ``(spark, tables_dir, ...)`` where ``tables_dir`` holds one
``<table>.parquet`` per input table. Jobs that write results put them in fresh folders
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``) unless given a
location, and return what they wrote, read back.
"""
