"""storelens: multi-tenant shop analytics on Spark.

Businesses (tenants) upload customer, product and order-line files. storelens
loads and cleans those uploads into a Parquet store and answers filtered
questions about them as Spark DataFrames: sales breakdowns, RFM segments,
churn and win-back offers, basket rules, customer similarity and personas,
lifetime value, profitability and restocking, and what-if scenarios.

Entry points:

* :class:`storelens.sources.store.Store` opens a store directory.
* :class:`storelens.operators.base.Filters` holds a tenant and optional filters.
* :mod:`storelens.jobs` exposes every analysis as ``fn(spark, store_dir, ...)``.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
