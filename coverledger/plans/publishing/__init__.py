"""Sorting, totalling, formatting and publishing of the eight daily reports."""
