"""estatekit: Spark-native analytics for public-housing resale transactions.

The library lands full CSV snapshots of resale sales, gives the keyless rows
stable duplicate-preserving keys, loads them insert-only into a history, and
builds a star-schema mart plus average-price reports on top of it. Every
operation is a DataFrame transformation planned by Catalyst; I/O sits at the
edges (``estatekit.sources``).
"""

__all__ = ["session", "schemas"]
