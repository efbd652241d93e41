"""Typed reads of the stored tables, the merged scan log, raw payload parsing and exports."""
