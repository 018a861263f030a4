"""Readers and writers: text folders, feed tables, result sinks, keyed snapshot tables."""
