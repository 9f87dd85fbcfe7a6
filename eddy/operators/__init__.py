"""Operators from DataFrame to DataFrame: ordered prefixes, windows, watermarks,
sessions, running totals, keyed tables, topics and sketches."""
