"""Structured Streaming jobs that keep warehouse tables current as files arrive.

Each job takes streams from ``Landing.stream`` and returns a ``DataStreamWriter``. Run it with
``runner.run_available_now`` from a scheduler, or with ``runner.start`` as a long-running query.
"""
