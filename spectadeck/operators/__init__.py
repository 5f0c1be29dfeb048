"""Reusable DataFrame transformations: sessions, prediction rounds, joins and constraints."""
