"""End-to-end jobs that chain loading, cleaning, analysis and export."""
