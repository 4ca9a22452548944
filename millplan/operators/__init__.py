"""Reusable DataFrame transformations for building plans and reports."""
