"""PySpark customer analytics for a shopping-mall loyalty programme.

A *scan* is a shopping bill that a customer submits. The library aggregates scans, offers, games, app
activity and ledgers into one feature row per customer, and builds reports, models and live (streaming)
tables on the same definitions.
"""

__version__ = "0.1.0"
