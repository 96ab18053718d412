"""carestar: a Spark-native clinical analytics warehouse.

Raw electronic-health-record exports (all-text tables) are landed, typed into a
star schema with hashed surrogate keys, loaded idempotently into stored tables
and summarised into reporting marts.  Every step is a lazy DataFrame function;
only :mod:`carestar.plans.warehouse`, :mod:`carestar.sources` and
:mod:`carestar.streaming` read or write storage.
"""

__all__ = ["schemas"]
