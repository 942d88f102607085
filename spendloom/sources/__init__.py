"""Input readers and output stores used by the jobs."""
