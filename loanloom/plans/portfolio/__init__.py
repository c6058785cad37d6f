"""Loan portfolio snapshots, balance movements, estimates and audit samples."""
