"""Quality filtering with interpretable rules learned from labeled documents."""
