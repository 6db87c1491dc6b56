"""Ingestion of manually entered sales books and staff lists into typed tables."""
