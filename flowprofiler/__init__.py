"""Spark-native profiling of labelled network-flow tables.

The library loads and cleans flow exports, ranks the features that separate
their labels, splits each label into behaviour profiles, summarises and
projects those profiles, audits their stability under noise and ranks
mitigation actions for attack profiles.  Every step is a function from
DataFrames to DataFrames, so results can be composed, queried or saved.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
