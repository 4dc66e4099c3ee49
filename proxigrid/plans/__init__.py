"""Jobs: read the tables under a data folder, run operators, write result tables.

Each job takes (spark, data_dir, ...) and returns a DataFrame.  Jobs that
must persist a table write it under the session's shared checkpoint folder
(spark.checkpoint.dir) and return the table as read back, which also cuts
the lineage.
"""
