"""orderflow: purchase-order backlog analytics on Apache Spark.

The library assembles purchase-order lines from a warehouse star schema
(orders, ERP lines, containers, a carrier milestone feed and last-mile
deliveries), classifies every line through ordered business rules, plans
expected delivery dates from container capacity, and publishes reports and
snapshots.  Everything is expressed with DataFrame operations so that Spark's
optimizer chooses the physical plan.
"""

__version__ = "0.1.0"
