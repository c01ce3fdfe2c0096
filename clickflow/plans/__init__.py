"""End-to-end jobs. Each module holds DataFrame -> DataFrame transforms and, for each
published report, a ``*_job(spark, data_dir, ...)`` function that reads the input tables
from ``data_dir`` and returns the report."""
