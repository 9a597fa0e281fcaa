"""DataFrame -> DataFrame steps: ordering, batching, summaries, signals, merges."""
