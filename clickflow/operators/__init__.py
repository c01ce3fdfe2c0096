"""Reusable DataFrame operators: ranking, session sequencing, joins and sketches."""
