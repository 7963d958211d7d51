"""Service exports: the current account and location lists, routes and their history."""
