"""Change-feed merges and streaming jobs over CRM exports."""
