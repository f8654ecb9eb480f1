"""Readers and writers for the shop's tables."""
