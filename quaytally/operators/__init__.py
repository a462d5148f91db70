"""Checks and analyses of listings, ledgers, documents, terminal events and containers."""
