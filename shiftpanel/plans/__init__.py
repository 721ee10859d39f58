"""Whole runs: check every input, then write every output together."""
