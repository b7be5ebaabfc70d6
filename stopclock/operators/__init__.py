"""DataFrame transformations that build the marts, and their shared utilities."""
