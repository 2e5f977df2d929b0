"""Structured Streaming versions of the landing jobs: records as responses land, current orders
kept up to date, first sightings and request failures per hour, all restartable from a checkpoint."""
