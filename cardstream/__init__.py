"""cardstream: card-transaction analytics on Spark.

Batch and Structured Streaming jobs over a message topic of card transactions:
decode and enrich each message, keep an append-only bronze table, maintain
all-history gold summaries with a keyed upsert, publish raw CSV files to the
topic, and consolidate streamed CSV parts into one validated extract for BI
tools.  Every transform is a ``DataFrame -> DataFrame`` function built from
Spark's own operators, so the same code serves batch jobs and streams.
"""

__all__ = ["schema", "session"]
