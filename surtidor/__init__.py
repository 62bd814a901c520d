"""surtidor: fuel-station price history on Spark.

Periodic JSON captures of station prices are kept append-only in a RAW layer,
normalised into typed SILVER tables, and served as a GOLD star schema through
idempotent loads and upserts, in batch or with Structured Streaming. On top of
that sit audit checks and price analytics (current prices, changes, trends,
rankings), all written as DataFrame operators over Spark's built-in functions.
"""

__version__ = "0.1.0"
