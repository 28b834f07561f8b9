"""Reusable DataFrame transformations, from staging to the marts."""
