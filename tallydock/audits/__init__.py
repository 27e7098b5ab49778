"""Read-only audits of deliveries, the strict and permissive load modes, and the raw table."""
