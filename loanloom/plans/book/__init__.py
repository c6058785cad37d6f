"""Business definitions over the raw tables, shared by all marts and reports."""
