"""Readers: text files with line positions, landing folders as streams, records
ended by a literal separator, and keyed tables that are created when missing."""
