"""Reports on the star schema and on raw orders."""
