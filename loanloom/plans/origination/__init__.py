"""Loan origination quality analysis."""
