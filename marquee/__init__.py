"""marquee: box-office analytics on Spark.

Weekly chart responses are parsed into a de-duplicated fact table, folded
into per-area quarterly title totals, and queried for rankings, genre
counts and the relation between sales and screens.  Every job is a
DataFrame transformation built from Spark's own functions, so Catalyst
plans it and it runs unchanged on a cluster.
"""

__all__ = ["session", "schemas"]
