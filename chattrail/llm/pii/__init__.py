"""Replace PII with realistic surrogates that preserve readability and referential integrity."""
