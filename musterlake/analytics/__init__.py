"""Workforce analytics beyond the five standard reports."""
