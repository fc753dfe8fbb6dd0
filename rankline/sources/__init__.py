"""Readers with explicit schemas, row validation with quarantine, and writers."""
