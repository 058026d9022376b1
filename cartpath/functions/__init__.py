"""Shared column expressions for funnel steps, monetary amounts, rates, price bands and dates."""
