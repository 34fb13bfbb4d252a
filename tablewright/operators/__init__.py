"""DataFrame transformations: cleaning, encoding, joining, counting, ranking and resampling."""
