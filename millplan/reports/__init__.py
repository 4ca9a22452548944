"""Plan reports by material, order, die, machine and run."""
