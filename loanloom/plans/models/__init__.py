"""Loan book modelling jobs: scoring, segmentation, age-period-cohort analysis and anomaly detection."""
