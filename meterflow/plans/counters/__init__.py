"""Firewall counter listings: log export and per-address traffic metrics."""
