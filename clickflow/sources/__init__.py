"""Readers: project tables with declared schemas, text, whole files and streams."""
