"""Table, file-stream and topic readers with declared schemas."""
