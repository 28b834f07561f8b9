"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

Queries that write tables use a scratch store, which lasts for the lifetime of the application.
To persist the tables, run the same job against your own store, from Python or the command line.
"""

from datetime import date

# Default run date: the date up to which the feeds in a data directory have delivered data.
RUN_DATE = date(2025, 9, 15)
