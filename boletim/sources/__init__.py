"""Readers for the panel table, the raw extract files and the message topics."""
