"""starmart: star-schema ETL and sales marts on Spark.

The package turns a flat, all-text feed of retail sale lines into a typed
staging table, splits it into a star schema keyed by deterministic SHA-256
hashes, and builds six reporting marts (products, customers, months, stores,
suppliers and product quality) with ranks, group totals, period-over-period
change and a rating-to-sales correlation.

Every operator is a plain function from DataFrames to DataFrames built from
Spark's own expressions, so Catalyst plans the work and nothing is routed
through the Spark driver. Importing the package starts no session.
"""

__version__ = "0.1.0"
