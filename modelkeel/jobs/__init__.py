"""End-to-end jobs that validate input, run operators and write to a single ``output`` folder.

Rerunning a job with the same folder overwrites its output, except for model call journals and
upserted tables, which the job resumes from.
"""
