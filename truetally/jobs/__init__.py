"""Batch jobs that write to a warehouse. Each can be rerun or resumed after an interruption."""
