"""transitpulse: vehicle-location feed analytics on Spark.

The package decodes live transit feeds (server-sent events and a message
log of JSON envelopes) into a typed table of vehicle positions, counts
activity per position and in sliding time windows, assembles trip
trajectories and measures the great-circle distance every trip covered.
All work is expressed with the DataFrame and Structured Streaming APIs so
that it partitions across a cluster.
"""

__all__ = ["schemas", "session"]
