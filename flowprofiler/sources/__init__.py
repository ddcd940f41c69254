"""Readers and writers for flow exports and result tables."""
