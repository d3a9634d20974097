"""Structured Streaming jobs that read landing directories. Every job resumes from its checkpoint."""
