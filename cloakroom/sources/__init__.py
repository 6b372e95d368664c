"""Readers and writers for landing directories, exports, catalog tables and scratch space."""
