"""Spark jobs for a sales warehouse, weather marts, public-safety streams and crime statistics."""

__version__ = "0.1.0"
