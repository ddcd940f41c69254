"""Composed plans: the end-to-end profiling run and the named jobs over flow tables."""
