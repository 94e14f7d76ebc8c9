"""Data-quality checks on the raw tables. The checks report issues without modifying their input."""
