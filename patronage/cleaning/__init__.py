"""Convert raw exports and uploaded CSV files into typed tables."""
