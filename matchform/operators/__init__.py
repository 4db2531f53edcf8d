"""DataFrame transformations for football data, applied to all divisions at once."""
