"""Structured Streaming jobs and their arrival-clock watermark."""
