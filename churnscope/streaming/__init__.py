"""Structured Streaming jobs over the event stream and the raw log drops.

Every job keeps its progress in a checkpoint folder and its results in
storage, so it can be stopped at any point and restarted from the
checkpoint without losing or repeating input.
"""
