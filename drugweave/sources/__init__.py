"""Input file readers and output directory management."""
