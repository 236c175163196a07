"""Spark analytics for an online grocery shop that takes orders and delivers them.

The package works on the shop's twelve business tables (catalogue, shoppers, orders, order
lines, status history, deliveries and boxes).  Every job is a function from DataFrames to
DataFrames, planned by Catalyst and run on the executors; the ``*_job(spark, folder)``
wrappers read the tables from a folder of Parquet files first.
"""

__version__ = "0.1.0"
