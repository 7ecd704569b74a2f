"""Readers for the landed tables and for the chat topics as streams."""
