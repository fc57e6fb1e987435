"""Readers of landed tables and writers of reports, alerts and table versions."""
