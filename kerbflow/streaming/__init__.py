"""Streaming queries that keep tables up to date as fetches are ingested.

Fetches can arrive days late and none may be dropped, so no stream has a watermark. Results are independent of
micro-batch boundaries, file order, duplicate fetches and restarts.
"""
