"""Tidebook: order-book ingestion and market analytics on Apache Spark.

Terminology used throughout the package:

* A *poll* is one full snapshot of the open orders in a set of regions.
* A *marker* is a row recording that a poll covers a region, even if it returned no orders.
* The *book* is the current set of open orders.
* A *market* is one ``(type_id, region_id, station_id)``; a *side* is its buy or sell orders.
* A *frame* holds statistics for every two-sided market at one poll; the *history* is all frames.
* A *quote* is a history row with a positive best bid and ask; its *mid* is the mean of the two.
"""

__version__ = "0.1.0"
