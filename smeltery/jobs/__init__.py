"""Pipeline jobs. Each takes its directories and target namespace as arguments and is safe to rerun."""
