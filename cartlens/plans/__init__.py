"""Batch jobs that read from an input directory, apply operators and write to an output directory."""
