"""Readers and writers: the given trip tables, CSV exports, API pages and the layer catalog."""
