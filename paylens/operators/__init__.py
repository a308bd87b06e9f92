"""DataFrame-to-DataFrame operators of the payments analysis."""
