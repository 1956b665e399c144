"""Reusable DataFrame operators of the load."""
