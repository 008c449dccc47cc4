"""fleetlens: sensor-feed analytics on Spark.

Turns raw device payloads into validated measurements, removes redelivered and
resent readings, groups readings per device into event-time windows with
late-data handling, and flags readings far from their window's mean.  The same
column logic serves batch tables and Structured Streaming queries.
"""

__version__ = "0.1.0"
