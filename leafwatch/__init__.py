"""leafwatch: Spark jobs over plant-sensor collector logs.

Collectors ("runs") load the active registry devices of some zones, scan for
Bluetooth advertisements, bind the sensors they hear and poll each bound sensor
every 20 minutes for raw characteristic bytes.  This package turns the logs of a
whole fleet of collectors into readings, discovery results and device-health
tables with the DataFrame API, in batch and as Structured Streaming jobs.
"""

__all__ = ["schemas", "session"]
