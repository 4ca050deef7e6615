"""Event ingestion: publishing, validating and parsing JSON messages."""
