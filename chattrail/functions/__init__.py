"""Column-to-column functions for both batch and streaming queries."""
