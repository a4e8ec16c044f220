"""Structured Streaming jobs over arriving fact files.

Each job reads its feed with ``readStream`` and handles every micro-batch in
``foreachBatch``: per-batch results are written under the job's state folder
keyed by batch id (a replayed batch overwrites its own output), so a restart
from the stream checkpoint resumes without double counting. Results that
depend on arrival order are computed exactly inside a batch from arrival
times, so they do not depend on how the feed is cut into batches.
"""
