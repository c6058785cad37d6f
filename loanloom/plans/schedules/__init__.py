"""Repayment schedules and loan book performance against schedule."""
