"""Runnable jobs and reports over the feed tables and landing folders."""
