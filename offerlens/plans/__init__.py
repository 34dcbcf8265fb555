"""End-to-end batch jobs that read files or saved tables and publish their results."""
