"""shelfscope: product and customer-review analytics as Spark DataFrame jobs.

The package turns stored retail search and product pages into clean
``products`` and ``reviews`` tables, scores review sentiment, tags product
aspects, mines praise and complaint themes, and builds product, brand,
aspect, overview and insight tables plus filtered dashboard views.

Every job is a DataFrame-in, DataFrame-out function; the heavy work runs on
Spark executors and the optimizer plans it.
"""

__all__ = ["config", "functions", "operators", "plans", "sources"]
