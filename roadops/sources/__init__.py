"""Readers of the raw tables and of landed payloads (feed polls, counter files, JSON pages, CSV folders)."""
