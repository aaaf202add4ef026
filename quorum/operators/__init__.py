"""DataFrame operators: matching, deduplication, tallies, winners and analytics."""
