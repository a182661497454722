"""Behavioural segmentation: training, assignment, evaluation and profiling."""
