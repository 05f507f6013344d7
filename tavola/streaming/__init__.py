"""Structured Streaming jobs: bronze ingestion, silver flattening (from bronze
or straight from the topic), streamed enrichment and review labelling, and
stateful running totals, de-duplication and event-time windows.

Every query keeps its progress in its own checkpoint folder, drains what is
available and stops (``availableNow``), so a rerun resumes where the last one
ended and adds nothing when there is no new input.
"""
