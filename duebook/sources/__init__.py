"""Storage access for input tables, snapshot stores and the shared scratch directory."""
