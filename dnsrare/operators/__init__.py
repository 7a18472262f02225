"""DataFrame-to-DataFrame operators of the DNS analysis."""
