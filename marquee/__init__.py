"""Spark jobs for a multi-tenant cinema business.

The package turns type-tagged key-value items into a JSON Lines lake,
validates and normalises the lake into seven relational tables, and runs
the business reports (order details, product sales, reservations with
movies, purchase history, seat availability, revenue per tenant) as
distributed DataFrame jobs.

Subpackages:

* ``functions``  column expressions: time-text and number coercion, exact money sums.
* ``operators``  DataFrame-to-DataFrame building blocks (decode, validate, split).
* ``sources``    readers and writers: tagged items, lake snapshots, results, warehouse.
* ``plans``      the named jobs: extracts, entity loads, reports, views, pipelines.
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
