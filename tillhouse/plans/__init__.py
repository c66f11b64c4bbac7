"""Jobs composed of sources, operators and storage."""
