"""DataFrame-to-DataFrame operators of the settlement engine."""
