"""Live feeds: change-log and tracking-log streams.

The transforms here take a DataFrame and return a DataFrame, so the same
code runs on a streaming read (``readStream``) and on a batch read of the
same files; tests compare the two.
"""
