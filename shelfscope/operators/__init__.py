"""DataFrame-to-DataFrame transformations that never modify a store."""
