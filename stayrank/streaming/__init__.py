"""Streaming jobs that incrementally update tables as impressions, corrections and exports arrive."""
