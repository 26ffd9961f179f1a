-- Flagged readings only, all anomaly columns.
SELECT * FROM ({anomaly_flags}) WHERE is_anomaly
