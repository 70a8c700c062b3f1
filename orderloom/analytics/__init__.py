"""Reports on sales, sellers, buyers and logistics."""
