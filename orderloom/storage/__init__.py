"""Table storage: atomic writes, data layers and catalog registration."""
