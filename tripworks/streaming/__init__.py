"""Arrival-driven loading of newly landed monthly files."""
