"""Data marts for the dashboard: finance, sales, clients and advertising."""
