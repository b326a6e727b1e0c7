"""Reusable DataFrame transformations that do not read or write job inputs or outputs."""
