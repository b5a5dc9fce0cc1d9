"""Runtime utilities for all jobs: session setup, shared scratch space and file system access."""
