"""Reports on sessions, funnels, revenue, customers and products."""
