"""Skew-resistant DataFrame operators that avoid sending all rows of a hot key to one task."""
