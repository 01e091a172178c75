"""sensorlake: a consent-gated sensor data lake on Spark.

Customer records and two sensor feeds (phone accelerometer, step trainer) land
as raw JSON lines. The zone jobs keep the data of customers who agreed to
research use (trusted zone), keep the customers and devices that actually have
readings (curated zone), and align both sensor feeds in time into a table for
machine learning. Around the zone jobs sit ingest with quarantine, catalog
registration and JSON zone storage, incremental (streaming) loads, audits,
validation reports and profiling.

Every job is a ``DataFrame -> DataFrame`` function on built-in Spark operators,
so Catalyst plans it and AQE adapts joins and partitions at run time.
"""

__version__ = "0.1.0"
