"""Batch DataFrame transforms: parsing and flattening, enrichment, marts,
monitoring, data-quality reports, review analytics and models."""
