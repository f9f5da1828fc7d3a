"""DataFrame transformations. A single query plan handles any number of months or runs."""
