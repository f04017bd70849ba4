"""Credit-risk analytics on the source tables: losses, relief cases, borrowers, cash flow and statistics."""
