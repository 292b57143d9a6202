"""Generic ``DataFrame -> DataFrame`` operators composed by the trip models."""
