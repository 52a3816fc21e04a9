"""Structured Streaming jobs: file-arrival logs, current-value upserts, stream
deduplication, running load counts and incremental workbook ingestion. Every query
keeps its progress in a checkpoint so a restart neither skips nor repeats input."""
