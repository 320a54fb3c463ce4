"""lodestar: a Spark-native dimensional warehouse loader.

Turns transactional sales, purchasing and stock extracts into a star schema:
a generated calendar, type 1 and type 2 slowly changing dimensions with stable
surrogate keys, exact-decimal sales, purchase and inventory facts, incremental
and restart-safe loads, integrity checks and monthly KPIs.
"""

__version__ = "0.1.0"
