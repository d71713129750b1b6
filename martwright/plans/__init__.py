"""Warehouse load jobs: single-file loads, scheduled runs, catch-up loads and multi-shop loads."""
