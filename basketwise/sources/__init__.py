"""Schemas, readers, atomic writers and model persistence."""
