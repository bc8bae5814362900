"""Reading logs and CSV exports, and writing results."""
