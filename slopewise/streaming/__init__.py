"""Structured Streaming jobs.

Each job processes the files that have arrived since its last run, updates its tables in
`output_dir` after every micro-batch, and returns the current result. Schedule it with the same
`output_dir` to keep that result up to date; an interrupted run resumes without losing or
duplicating rows. No job uses a watermark, because surveys and rainfall readings must be processed
however late they arrive.
"""
