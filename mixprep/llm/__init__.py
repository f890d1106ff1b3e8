"""Training-data preparation for language models: deduplication, filtering, mixing and packing of documents."""
