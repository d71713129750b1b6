"""Post-load repair and maintenance jobs for the warehouse."""
