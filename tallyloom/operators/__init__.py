"""Row-level operators over landed and stored records."""
