"""DataFrame -> DataFrame operators of the margin report."""
