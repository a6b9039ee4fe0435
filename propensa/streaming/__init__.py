"""Incremental jobs that keep ledger features current as rows land."""
