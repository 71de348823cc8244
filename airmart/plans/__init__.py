"""Logical plans of the airline jobs: views, reports, checks, analytics and copies."""
