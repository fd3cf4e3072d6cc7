"""End-to-end queries and jobs."""
