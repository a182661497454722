"""Runtime utilities for all jobs: file system access, scratch tables and size-limited data transfers."""
