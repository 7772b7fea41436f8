"""Read-only pipeline audits: feed health and row-level reconciliation."""
