"""Readers of the raw area, the ledger and the catalog."""
