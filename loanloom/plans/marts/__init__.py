"""The six data marts that feed the risk dashboard."""
