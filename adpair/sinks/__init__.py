"""Outputs: the bulk search-index writer and the quarantine."""
