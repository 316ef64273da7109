"""parkwing: Spark jobs for drone-reported parking violations.

Raw violation exports are prepared into ticket tables, published as JSON
messages on a device topic, routed by content into storage, alert and
dead-letter routes, rendered into e-mail notifications, archived into
rolling text files and read back into tables.  Every step is a DataFrame
or Structured Streaming plan, so the same code runs on a laptop and on a
large cluster.
"""

__version__ = "0.1.0"
