"""Spark jobs that turn landed city pages, forecasts and flight arrivals into tables for fleet planners."""

__version__ = "0.1.0"
