"""Whole jobs, named queries over a folder of log tables, and reference SQL."""
