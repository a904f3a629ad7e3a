"""End-to-end plans: named queries over a data folder and the storing jobs."""
