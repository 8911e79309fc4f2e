"""Jobs that chain operators from stored tables to results and written tables."""
