"""Structured Streaming jobs: the landed-file counters and the topic follower."""
