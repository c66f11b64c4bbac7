"""Readers for files, file contents, REST responses and object listings."""
