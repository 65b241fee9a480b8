"""starmart: a Spark-native star-schema loader and sales-reporting library.

The library turns a flat retail sales feed (CSV files of 50 text columns) into a
star schema of seven dimensions and one fact, audits it, and computes six sales
reports from it.  Every step is a DataFrame transformation that Spark plans and
runs in parallel; nothing passes whole through the driver.
"""

__all__ = ["model"]
