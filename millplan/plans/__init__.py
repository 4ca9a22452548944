"""Planning rules and the jobs that run them and persist their results."""
