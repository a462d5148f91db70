"""Reconciliation jobs that maintain the ledgers, the event store and the report."""
