"""Ingest, validate and deduplicate a feed of purchase records on Spark.

Producers send each purchase record as a keyless JSON message to a topic.
This package decodes the messages, lands the valid records, keeps the
distinct records and a ledger of surplus copies, enriches records from
lookup tables and publishes the results, as batch jobs or incrementally.
"""

__all__ = ["schema"]
