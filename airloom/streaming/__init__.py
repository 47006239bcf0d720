"""Structured Streaming over the feed. Every query here resumes from its checkpoint."""
