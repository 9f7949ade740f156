"""coinmill: market-snapshot analytics on Spark.

Provider pages land in an append-only bronze table, are cleaned into a star
schema (asset dimension + market fact) and summarised into gold reporting
tables, with the analytics, checks and maintenance jobs around them.
"""
