"""Readers and writers for raw, processed and feature tables."""
