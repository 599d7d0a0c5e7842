"""Feed readers and the warehouse table store."""
