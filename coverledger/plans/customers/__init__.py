"""Customers and households, derived from policies that have no customer ID."""
