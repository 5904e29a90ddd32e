"""Column expressions shared by the jobs and reports."""
