"""Streaming jobs that incrementally update warehouse tables as data arrives.

Updates may be weeks late and none may be dropped, so a watermark cannot bound the state store.
Each job keeps its state in warehouse tables instead and commits it atomically with its output.
"""
