"""plantstream: a Spark engine for factory sensor messages.

Messages from environment stations, equipment and worker wearables arrive as
JSON text, in batches or as a stream.  The library parses each message once,
stamps Seoul wall-clock time, labels danger levels and equipment faults from
rule tables, routes every message to a topic named by its category and files
equipment readings into an hourly archive partitioned by date, zone and
machine.  Every transformation is a DataFrame -> DataFrame function built from
Spark's own expressions, so the same code runs in batch and in Structured
Streaming.
"""

__version__ = "0.1.0"
