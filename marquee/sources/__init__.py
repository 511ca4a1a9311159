"""Schemas, readers, snapshot writers and record exports."""
