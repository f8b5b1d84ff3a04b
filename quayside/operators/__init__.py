"""DataFrame transformations shared across jobs.

All operators assume skewed data, where a single key may account for a large fraction of the rows.
"""
