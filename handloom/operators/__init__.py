"""Reusable DataFrame operators. Column names are parameters, so none is tied to one table."""
