"""DataFrame-to-DataFrame operators that the jobs chain together."""
