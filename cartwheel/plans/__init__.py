"""End-to-end jobs over folders of raw store tables."""
