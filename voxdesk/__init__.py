"""voxdesk: customer-feedback analytics on Spark.

Loads feedback records delivered as JSON payloads or CSV exports into a typed
landing table, publishes it with per-product metrics, scores review sentiment
and customer satisfaction, and composes staff and complaint reports into an
outbox, all as DataFrame jobs.
"""

__version__ = "0.1.0"
