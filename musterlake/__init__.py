"""Workforce analytics on Spark: build validated tables and reports from employee records."""
