"""Batch jobs that take paths. Each returns its main result and is also a subcommand of ``python -m basketwise``."""
