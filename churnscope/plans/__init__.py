"""Multi-step batch jobs that read stored tables and write new ones."""
