"""End-to-end jobs. Each takes inputs and output locations, and writes the processed result."""
