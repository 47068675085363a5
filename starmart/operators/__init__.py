"""DataFrame-to-DataFrame operators: dimensions, fact, hierarchies, reports, checks, loads."""
