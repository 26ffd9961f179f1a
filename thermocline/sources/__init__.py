"""Table and topic sources and sinks, addressed by path."""
