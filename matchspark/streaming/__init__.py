"""Structured Streaming jobs that update tables incrementally.

Each job writes its output to ``<output_dir>/table`` and resumes from a checkpoint stored alongside it.
Match results can arrive years late, so no job uses an event-time watermark: the final table does
not depend on arrival order, batch boundaries or restarts.
"""
