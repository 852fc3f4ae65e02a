"""cardstream: card-payment transaction analytics on Spark.

JSON transaction messages from a partitioned message log are decoded, validated and
deduplicated into a ledger (one row per transaction id, first arrival wins), screened by a
two-tier amount rule into fraud alerts, and summarised into monitoring reports. The same
DataFrame operators serve batch tables and Structured Streaming micro-batches.

Layout:
    functions/  column expressions (payload decoding, time text, money, labels)
    operators/  DataFrame -> DataFrame building blocks
    sources/    table readers, message-log feeds and the idempotent table store
    plans/      end-to-end batch jobs and the catalog of named queries
    streaming/  long-running jobs built from the operators
"""

__version__ = "0.1.0"
