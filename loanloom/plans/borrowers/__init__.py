"""Borrower-level reports on the loan portfolio."""
