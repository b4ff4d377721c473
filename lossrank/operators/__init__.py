"""DataFrame-to-DataFrame steps of the expected-loss ranking."""
