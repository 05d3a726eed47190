"""The jobs that users run.

Every job takes a session, the inputs (a folder of tables, or a sources object) and optional settings, and
returns its result. A job computes what it needs from the inputs, never from an earlier job's tables, unless
its purpose is to bring a stored table up to date. Jobs that store a table write below `settings.target`.
"""
