"""Clickstream and commerce studies of the online shop."""
