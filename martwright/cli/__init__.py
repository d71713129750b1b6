"""Command-line interface with one subcommand per job, for manual and scheduled runs."""
