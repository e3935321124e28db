"""Ready-made jobs.

A job is a function of a session and the folder that holds the input tables, and returns a
DataFrame. Jobs that store tables also take a ``database``; without one they create a new database
in the cluster's checkpoint folder.
"""
