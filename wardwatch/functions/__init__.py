"""Column expressions: time, clinical thresholds, JSON documents, sentences and vectors."""
