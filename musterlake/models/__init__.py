"""Models trained on employee records."""
