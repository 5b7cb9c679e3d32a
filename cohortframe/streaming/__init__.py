"""Streaming jobs over the visit feed and keyed upserts of the hospital extracts."""
