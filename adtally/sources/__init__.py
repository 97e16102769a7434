"""Event source readers and table storage."""
