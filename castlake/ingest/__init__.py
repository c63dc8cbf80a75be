"""Ingest insert requests: validate JSON payloads, generate keys, append rows and record rejects."""
