"""Streaming jobs that incrementally update tables as files arrive.

Each ``follow_*`` function returns a configured stream writer; the caller sets the trigger and
starts it. No job sets a watermark, because a revision may arrive weeks late and must still apply.
State that grows with the number of series is therefore stored in tables, not in executor memory.
"""
