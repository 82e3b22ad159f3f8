"""Structured Streaming jobs with restartable, exactly-once sinks."""
