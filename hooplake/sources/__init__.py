"""Data sources and storage: feeds, archives, object listings and catalog tables."""
