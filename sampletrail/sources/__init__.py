"""Readers for source systems and manually maintained spreadsheets, plus table storage."""
