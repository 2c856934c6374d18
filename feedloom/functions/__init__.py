"""Column expressions for the feed's JSON documents and dates."""
