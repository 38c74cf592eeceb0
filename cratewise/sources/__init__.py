"""Storage I/O for file trees, archives, CSV files and persisted tables."""
