"""Readers for external inputs: feed files, the file store, code lists and rules."""
