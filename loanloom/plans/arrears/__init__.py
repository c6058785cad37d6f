"""Delinquency, recovery and default reports."""
