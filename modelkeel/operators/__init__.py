"""DataFrame transformations, grouped by use case."""
