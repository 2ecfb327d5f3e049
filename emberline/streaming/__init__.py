"""Structured Streaming jobs.

Each `start_` function starts its job, or resumes it from the checkpoint in its output directory, and
returns the running query. By default the query processes all available data and then stops; with an
`interval`, such as "1 minute", it keeps running on a processing-time trigger.
"""
