"""Data privacy jobs that protect employees' personally identifiable information (PII)."""
