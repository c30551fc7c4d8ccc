"""Landed files, the bronze store and the ingest ledger."""
