"""Structured Streaming jobs that update warehouse tables as files arrive.

The jobs never drop late-arriving data and can be safely stopped and restarted at any point.
"""
