"""Predefined queries that run the jobs on a dataset directory (see ``wakeline.sources.dataset``).

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Any output is written under
``spark.checkpoint.dir``; the dataset is never modified. Most queries have an adjacent ``.sql`` file
with an independent DuckDB reference implementation, and the tests compare the two results.

The dataset covers two weeks of e-commerce activity, with these reference timestamps:
"""

from datetime import datetime

FULL_LOAD_END = datetime(2024, 3, 2)
EXPORT_TIME = datetime(2024, 3, 8)
LOG_END = datetime(2024, 3, 15)
