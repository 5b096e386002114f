"""Data I/O: declared inputs, table storage, and readers for file and page contents."""
