"""Keyed tables, operation logs and reconciliation for three replicated grade stores."""
