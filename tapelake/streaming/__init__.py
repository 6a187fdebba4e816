"""Structured Streaming jobs.

Each job takes a site and a streaming DataFrame, from ``read_landing_stream`` or any source with the same schema, and
returns the running query. ``every`` sets the trigger interval, such as ``"30 seconds"``; without it, the job processes
the available data and stops. Checkpoints are stored in the site, so a restarted job resumes where it left off. All
sinks are idempotent, so replaying a batch does not change the result.
"""
