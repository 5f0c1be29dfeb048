"""Spark jobs that load, validate and model the telemetry of a livestream prediction game."""
