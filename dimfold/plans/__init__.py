"""Query plans: whole jobs over the project tables, one function per job."""
