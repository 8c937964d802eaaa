"""Event input and output: ingestion, quarantine, topics, replay and out-of-order analysis."""
