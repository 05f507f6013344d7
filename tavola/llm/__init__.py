"""Preparation of training text: search, de-duplication, filtering, sharding,
packing, page extraction and archives, each as a Spark job over whole tables."""
