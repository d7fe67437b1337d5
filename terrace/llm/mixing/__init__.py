"""Mix corpus sources to target weights, filling each source's token budget by solving a subset-sum problem."""
