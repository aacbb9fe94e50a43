"""Demand, kitchen and delivery models, trained and scored with Spark.

Only a bounded number of coefficients and per-day aggregates are collected to the driver.
Per-runner and per-customer parameters stay in DataFrames.
"""
