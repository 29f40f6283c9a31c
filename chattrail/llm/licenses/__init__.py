"""License notice detection: classify each paragraph by license family and confirm it by template matching."""
