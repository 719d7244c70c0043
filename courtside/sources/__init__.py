"""Readers, sheet loaders, HTML extraction and writers."""
