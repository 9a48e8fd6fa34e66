"""End-to-end batch jobs that read from input paths, run the operators and write their outputs."""
