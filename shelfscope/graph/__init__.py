"""Iterative graph algorithms over similar-product links and category paths."""
