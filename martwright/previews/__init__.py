"""Dry runs that preview individual load stages without publishing anything."""
