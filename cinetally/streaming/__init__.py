"""Structured Streaming jobs over feeds that arrive as files in a folder.

Each job reads new files of a folder as micro-batches (``maxFilesPerTrigger``),
keeps its progress in a checkpoint folder, and writes through ``foreachBatch``
into tables whose parts are keyed by batch id, so a batch replayed after a
restart changes nothing. ``trigger(availableNow=True)`` processes everything
present and stops; run it on a schedule or with a processing-time trigger.
"""
