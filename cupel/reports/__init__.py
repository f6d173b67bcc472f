"""Business reports on sales, customers and products."""
