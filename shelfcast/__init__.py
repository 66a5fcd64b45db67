"""Retail demand forecasting on Spark.

A *unit* is one item in one store, that is, one daily time series. The package cleans and profiles
sales, selects the units to model, builds their features, trains and backtests tree models,
and reports forecast accuracy.
"""

__version__ = "0.1.0"
