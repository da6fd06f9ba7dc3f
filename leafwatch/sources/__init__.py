"""Readers of the collector logs and writers of the output tables."""
