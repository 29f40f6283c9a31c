"""Shared operator utilities: document keys, sharding, and array operations for use inside tasks."""
