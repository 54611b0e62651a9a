"""Sales invoices: tax documents, tax IDs, withdrawals and the register."""
