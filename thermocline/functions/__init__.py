"""Column expressions shared by the operators: time buckets, JSON decoding and
the anomaly rules. All are built-in Spark expressions, so they run inside
whole-stage code generation."""
