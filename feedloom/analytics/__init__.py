"""Reports on account activity, retweet spread, conversations and the retweet network."""
