"""Column expressions and small driver-side numerics shared by the jobs."""
