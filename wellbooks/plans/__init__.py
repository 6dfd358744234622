"""Business jobs. Each module holds pure DataFrame functions and ``run_*`` entries
that read the tables from a data folder and return the result DataFrame."""
