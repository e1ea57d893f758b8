"""Jobs: each reads the input tables from a data directory and runs an operator chain.

Every job has the signature ``(spark, data_dir, ...) -> DataFrame``; keyword parameters have
the defaults the platform runs with.
"""
