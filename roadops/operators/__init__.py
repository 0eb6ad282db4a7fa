"""Reusable DataFrame operators: keyed maintenance, change sets, numbering, joins, windows, calendars and spatial joins."""
