"""Sinks for routed file output, atomic batch commits and primary-key tables."""
