"""Shared column expressions for text cleaning and date parsing."""
