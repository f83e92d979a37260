"""Whole jobs and ready-made queries composed from the operators."""
