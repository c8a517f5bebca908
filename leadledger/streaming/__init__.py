"""Structured Streaming jobs that update stored tables as files arrive.

``jobs`` runs them on a landing directory; the other modules accept any streaming DataFrame. Late
data is never dropped, so no job sets a watermark. Results are independent of micro-batch
boundaries, arrival order and restarts.
"""
