"""Readers for the clickstream, the billing records and the raw export files."""
