"""History reconstructed from full snapshots: change feeds, validity periods and price history."""
