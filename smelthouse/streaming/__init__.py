"""Structured Streaming jobs that update warehouse tables as deliveries arrive.

Each ``start_*`` function takes a streaming DataFrame and returns the running query. None uses a
watermark, because CRM data can arrive months late and late rows must not be dropped. The final
table contents are independent of arrival order, batch boundaries and restarts.
"""
