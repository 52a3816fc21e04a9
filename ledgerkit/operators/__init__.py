"""DataFrame -> DataFrame operators: reshaping, roll-ups, windows, merges, checks, diffs."""
