"""Readers for the broker's tables and downloads, and writers for reports."""
