"""Streaming jobs for the live event feeds and the upload directory."""
