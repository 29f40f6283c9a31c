"""Detect and redact credentials: broad regexes find candidates, and a random forest filters out false positives."""
