"""Loan-loss reserve adequacy and movement reports."""
