"""The streaming order job: topic source, landing, outputs and their targets."""
