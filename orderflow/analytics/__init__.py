"""Business reports on orders, customers and products."""
