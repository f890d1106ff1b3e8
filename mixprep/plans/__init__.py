"""Composite plans: the two fact tables, the whole job, and summary reports."""
