"""Query plans: the jobs a user runs, each taking a session and the folder of input tables."""
