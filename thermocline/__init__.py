"""thermocline: sensor telemetry on Spark.

Raw device messages land as text (bronze), decode into typed readings
(silver), roll up into 5-minute averages (gold) and are checked for
anomalies. Every stage is a DataFrame transform, so one definition serves a
batch backfill and a checkpointed Structured Streaming query.
"""

__version__ = "0.1.0"
