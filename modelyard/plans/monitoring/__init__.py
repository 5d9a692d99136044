"""Streaming jobs run as backfills over a stored log until they catch up."""
