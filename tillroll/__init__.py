"""tillroll: restaurant-loyalty and pizza-delivery analytics on Spark DataFrames.

Layout:

* ``sources``   – declared table schemas, batch/stream readers and a small
  path-based table store for job outputs.
* ``functions`` – Column-level helpers (list tokens, tz-free time arithmetic,
  exact half-away-from-zero rounding).
* ``operators`` – reusable DataFrame -> DataFrame building blocks (group
  extremes, as-of anchors, skew-safe ranking, list decoding, multiset
  arithmetic, least-squares fits, latest-per-key).
* ``plans``     – the analyses themselves, one function per report.
* ``streaming`` – Structured Streaming versions of the incremental jobs.
* ``jobs``      – one ``(spark, folder)`` entry point per report.
"""

__all__ = ["jobs"]
