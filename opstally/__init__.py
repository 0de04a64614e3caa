"""Operations analytics on Spark.

Composable DataFrame jobs that turn warehouse, order and cash records into
ranked replenishment and cycle-count queues, inventory KPIs, data-quality
checks with a publication gate, revenue, margin, cash-flow and receivables
reports, chart-ready exploratory summaries, bulk file ingest and join-key
discovery.  Every job is a plan of Spark SQL built-ins; nothing is gathered
on the driver except schema-sized values.
"""

__all__ = ["session"]
