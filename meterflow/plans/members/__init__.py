"""Cooperative members: mailing lists, annual meetings and duplicate records."""
