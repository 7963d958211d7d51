"""Wholesale bill documents: inventory, archive mirroring and duplicate detection."""
