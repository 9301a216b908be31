"""Reusable DataFrame operators: panels, growth, zones, units, corrections, labels, raking, joins."""
