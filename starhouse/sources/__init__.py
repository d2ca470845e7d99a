"""I/O for input feeds, file formats, the catalog and warehouse storage."""
