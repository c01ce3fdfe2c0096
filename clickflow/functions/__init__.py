"""Column expressions shared by the jobs. All are built-in Spark expressions except the
Unicode normalisers in :mod:`clickflow.functions.text`, which Spark has no built-in for."""
