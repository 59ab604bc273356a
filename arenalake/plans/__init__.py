"""Jobs and reports: read tables, run operators, write results."""
