"""DataFrame transformations that build reports on signals, the feed, accounts, positions and trades."""
