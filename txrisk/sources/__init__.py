"""Inputs and outputs: the transaction feed, delivered CSV files, imported profiles, CSV exports."""
