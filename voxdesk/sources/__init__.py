"""Readers and writers: JSON payloads, CSV exports, landing and output tables."""
