"""Corpus preparation for training text: extraction, filters, deduplication,
decontamination, formatting, scoring and tokenization as Spark jobs."""
