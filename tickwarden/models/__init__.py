"""Models trained on the feed. Predictive models train only on data before a cutoff, with no look-ahead."""
