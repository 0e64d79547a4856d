"""Readers and writers for input tables, the comment topic, the result store and scratch space."""
