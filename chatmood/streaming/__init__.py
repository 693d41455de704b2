"""Materialized tables that Structured Streaming updates incrementally as chat arrives.

Each is a ``StreamingTable`` whose contents are independent of batch boundaries, arrival order and restarts.
Log files can arrive days late and no line may be dropped, so none of the tables uses a watermark.
"""
