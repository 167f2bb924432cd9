"""Streams over arriving line files and merges into stored tables."""
