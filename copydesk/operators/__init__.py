"""DataFrame transformations for the completeness report, and their shared helpers."""
