"""DataFrame transformations. They are independent of storage layout, so they work on any input."""
