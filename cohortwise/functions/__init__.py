"""Row-level building blocks: Spark SQL expressions and the NumPy kernels that run in tasks."""
