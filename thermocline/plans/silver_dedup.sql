-- One row per distinct silver row.
SELECT DISTINCT * FROM readings
