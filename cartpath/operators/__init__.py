"""DataFrame transformations: warehouse table builders and the skew-resistant operators they use."""
