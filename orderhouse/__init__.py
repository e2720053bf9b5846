"""Order analytics and dimensional warehousing on Spark DataFrames.

Sub-packages:

* ``sources``   - table specs, schema-declared readers and the versioned table store.
* ``functions`` - column expressions shared by every plan (money, dates, text).
* ``operators`` - reusable DataFrame operators: surrogate keys, constraint checks,
  referential deletes, skew-aware group windows, type-2 merges, graph components.
* ``plans``     - the analyses themselves, as functions from DataFrames to DataFrames.
* ``jobs``      - runnable jobs ``(spark, root, ...)`` that read the exported tables under
  ``root``, run a plan, write its tables and return the result.
* ``streaming`` - Structured Streaming forms of the loads and running reports.
"""

__all__ = ["functions", "jobs", "operators", "plans", "sources", "streaming"]
