"""Customer feature engineering and segment mining on Spark.

Joins monthly subscriber usage to a tariff catalogue and profile snapshots, repairs missing values,
aligns the history and present periods onto one feature schema, encodes categories, splits and
balances the data repeatably, fits a leaf-capped decision tree with DataFrame aggregations and turns
its best leaves into ranked SQL rules that select customer segments.
"""

__version__ = "0.1.0"
