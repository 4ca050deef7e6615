"""Reports on revenue, orders, sessions, users and products."""
