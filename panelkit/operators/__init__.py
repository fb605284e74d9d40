"""Reusable DataFrame transforms: period roll-ups, windows, joins, geography."""
