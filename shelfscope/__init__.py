"""Shelfscope: load, validate and analyse product catalogues and their reviews on Spark."""

__version__ = "0.1.0"
