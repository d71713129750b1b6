"""Approximate queries using small, mergeable sketches, for cases where an exact result needs a full shuffle."""
