"""Plans: the wired-up roll-call pipeline, batch jobs and publishing."""
