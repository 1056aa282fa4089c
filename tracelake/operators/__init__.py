"""Reusable DataFrame transformations used to build plans and reports."""
