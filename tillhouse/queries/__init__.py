"""The retailer's standard jobs and reports, each a function taking ``(spark, data_dir)``.

``data_dir`` is read-only and contains one Parquet table per input, as listed in the README.
Queries that write data create a new sandbox warehouse in the cluster's shared directory and log
its path. Each module has a companion ``<module>_sql.py`` with equivalent DuckDB SQL, which the
tests use as an independent reference implementation.
"""
