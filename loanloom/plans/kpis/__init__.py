"""Dashboard KPIs built on the marts."""
