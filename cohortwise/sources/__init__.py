"""Input readers, and writers for exports, models and tables that persist across runs."""
