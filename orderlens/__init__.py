"""orderlens: order-event analytics on Spark.

Raw JSON order messages are decoded and validated, counted once per event in
an append-only ledger, rolled up into event-time windows that late events can
still revise, reported over ranges, scored by two explainable spike
detectors, and audited against the ledger.  Everything is expressed as
DataFrame operators and Structured Streaming jobs.
"""

__all__ = ["config", "schemas"]
