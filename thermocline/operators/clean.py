"""One trustworthy row per real measurement, from landed and topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .decode import decode_readings
from .devices import canonical_serial
from .ingest import messages_as_text

RECORD = ["topic", "partition", "offset"]
_EARLIEST = "2020-01-01T00:00:00Z"


def clean_readings(bronze: DataFrame, messages: DataFrame, ahead: str = "5 minutes") -> DataFrame:
    """Decoded records, each measurement once, with ``measured_at``.

    * A record that landed several times, or is still in the topic too, counts as
      it first landed.
    * Of records with the same text, which the bridge sent again, the earliest counts.
    * ``chip_id`` has one spelling per device; records without one are left out.
    * ``measured_at`` is the device's own time (``clock`` is "device").  If that is
      missing, before 2020 or more than ``ahead`` after the record was enqueued, the
      record's time stands in ("bridge").

    Faulty measures stay as they were sent.
    """
    landed = bronze.select(*RECORD, "timestamp", "payload", F.col("ingress_timestamp").alias("_landed"), F.lit(0).alias("_layer"))
    waiting = messages_as_text(messages).select(*RECORD, "timestamp", "payload", F.lit(None).cast("timestamp").alias("_landed"), F.lit(1).alias("_layer"))
    once = (
        landed.unionByName(waiting)
        .groupBy(*RECORD)
        .agg(F.min(F.struct("_layer", "_landed", "timestamp", "payload")).alias("_first"))
        .select(*RECORD, "_first.timestamp", "_first.payload")
    )
    sent = (
        once.where(F.col("payload").isNotNull())
        .groupBy("payload")
        .agg(F.min(F.struct("timestamp", *RECORD)).alias("_sent"))
        .select("payload", "_sent.*")
    )
    rows = decode_readings(sent, keep=[*RECORD, "timestamp"]).where(F.col("chip_id").isNotNull())
    event, enqueued = F.col("event_timestamp"), F.col("timestamp")
    earliest = F.lit(_EARLIEST).cast("timestamp")
    own = F.coalesce((event >= earliest) & (event <= enqueued + F.expr(f"interval {ahead}")), F.lit(False))
    return rows.select(
        *RECORD, canonical_serial(F.col("chip_id")).alias("chip_id"), F.when(own, event).otherwise(enqueued).alias("measured_at"),
        F.when(own, "device").otherwise("bridge").alias("clock"),
        F.get("temperature", F.lit(0)).alias("temp_c"), F.get("temperature", F.lit(1)).alias("temp_f"), "altitude", "pressure")
