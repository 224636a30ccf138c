"""Streaming and incremental upkeep of the clean readings and the feature table."""
