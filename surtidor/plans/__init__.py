"""Composed jobs: reports over stored tables, and the jobs that write the warehouse."""
