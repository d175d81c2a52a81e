"""Reusable DataFrame transformations shared by reports, batch jobs and streaming jobs."""
