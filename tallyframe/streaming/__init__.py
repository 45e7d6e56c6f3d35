"""Streaming queries that watch an input directory and incrementally update a stored result.

Each ``start_*`` function returns a running query. Its ``store`` directory holds both the result and
the checkpoint, so a query restarted with the same store resumes where the last one stopped. None
of the queries uses a watermark, so late data is never dropped.
"""
