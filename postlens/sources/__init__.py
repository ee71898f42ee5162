"""Sources and sinks: the topic feed, word files, legacy store exports and stored tables."""
