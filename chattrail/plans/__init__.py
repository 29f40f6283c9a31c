"""DataFrame transformations for each layer, from raw log lines to fact tables."""
