"""Readers and writers for input tables, stages, scratch space and the warehouse."""
