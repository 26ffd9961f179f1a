"""DataFrame -> DataFrame transforms: ingest, decode, series, anomalies,
rollups, device views, audits and table maintenance."""
