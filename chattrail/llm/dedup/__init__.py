"""Text deduplication: near-duplicate documents, repeated substrings and repeated sentence spans."""
