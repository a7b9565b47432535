"""botsift: click-stream bot detection on Spark.

Parses raw ad-event records, counts events per IP in tumbling event-time
windows, keeps a bot list of addresses that cross a threshold and releases
them after a time-to-live, and stores every event with an ``is_bot`` flag.
The same DataFrame operators serve batch backfills and Structured Streaming
jobs.
"""

from botsift.config import DetectorConfig, RUNNING, WINDOWED

__all__ = ["DetectorConfig", "RUNNING", "WINDOWED"]
