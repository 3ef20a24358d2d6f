"""streaming of the account and feed jobs."""
