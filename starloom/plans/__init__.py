"""Load plans: the jobs that build, publish and maintain the warehouse."""
