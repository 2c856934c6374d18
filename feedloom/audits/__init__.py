"""Reports on the quality and completeness of the feed, the topics and the stored tables."""
