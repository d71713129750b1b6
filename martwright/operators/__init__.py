"""Reusable DataFrame transformations. Publishing the results is left to ``martwright.plans``."""
