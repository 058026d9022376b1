"""Analytical reports. Each takes the warehouse as `Tables` plus keyword thresholds, and returns a DataFrame.

Ties are broken by row key, so rankings are deterministic. Unpartitioned windows are only applied to small
inputs: a top-N result, the price bands or one row per calendar period.
"""
