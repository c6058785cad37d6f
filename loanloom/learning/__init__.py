"""Deterministic models fitted on the full dataset in a few passes."""
