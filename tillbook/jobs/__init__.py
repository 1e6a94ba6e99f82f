"""Batch jobs that write tables. Each job can be interrupted at any point and safely rerun."""
