"""Reading and writing the feeds: stored tables, topics, history and serving tables."""
