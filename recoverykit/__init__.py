"""Reconciliation of carrier charge-backs on Spark.

Inventory write-offs charged back to a carrier are matched to the
distribution centre's recovery ledger and to ERP line items, labelled with
ordered business rules and summarised by document, status and month.

Every job is a lazy DataFrame plan; importing the package does no work.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
