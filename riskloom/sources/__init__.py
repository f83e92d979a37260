"""Readers and writers: typed table scans, CSV, the fitted-state store."""
