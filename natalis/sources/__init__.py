"""Readers for survey tables and writers for module and result tables."""
