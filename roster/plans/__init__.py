"""plans of the account and feed jobs."""
