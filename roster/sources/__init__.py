"""sources of the account and feed jobs."""
