"""Convert a chat service's event log into templated training text with a loss mask."""
