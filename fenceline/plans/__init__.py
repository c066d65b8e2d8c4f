"""End-to-end batch jobs: from raw files to processed and curated tables and published reports."""
