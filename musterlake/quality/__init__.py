"""Data quality jobs that profile, diagnose and quarantine invalid data."""
