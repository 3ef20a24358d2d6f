"""operators of the account and feed jobs."""
