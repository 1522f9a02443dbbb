"""What everything else runs on: the session, its size limits, scratch space and small files."""
