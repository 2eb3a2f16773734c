"""Film dump pipeline: staging, the normalized model, and downstream checks and reports."""
