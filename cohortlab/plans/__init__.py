"""End-to-end jobs on the study tables that read input paths, apply operators and write to an output directory."""
