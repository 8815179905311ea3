"""DataFrame transformations: normalization, inference, typing, packing, checks."""
