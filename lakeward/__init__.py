"""Layered sales warehouse on Spark.

Raw order-line extracts are landed as text, typed into an append-only history of
row versions (bronze), refined into one validated row per order line (silver) and
published as a star schema (gold) with reports on profitability, customers and
sales trends. Every step is a DataFrame operator built from Spark's own functions.
"""

__all__ = ["schemas"]
