"""Market-basket mining and seeded k-means over binary co-occurrence vectors, on Spark.

A *basket* (a plant taxon on a checklist line) holds *items* (territory codes).
Mining finds frequent item sets and association rules over baskets.  Transposed,
every item becomes an *entity* whose *features* are the baskets that list it, and
the entities are clustered with exact, reproducible Lloyd k-means.

All operators take and return Spark DataFrames; work is expressed with the
DataFrame API and MLlib so that Catalyst plans it and the data stays distributed.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
