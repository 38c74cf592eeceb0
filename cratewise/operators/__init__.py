"""DataFrame-to-DataFrame transformations that never modify stored tables."""
