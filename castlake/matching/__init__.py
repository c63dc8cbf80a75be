"""Detect duplicate film, actor and user records.

Only the catalogue's primary keys are unique, and a retried insert is assigned a new key.
"""
