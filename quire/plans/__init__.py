"""End-to-end batch jobs: read inputs, run operators, write outputs and quarantine."""
