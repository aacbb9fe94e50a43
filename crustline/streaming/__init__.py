"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Rows can arrive days late and must never be dropped, so no job uses a watermark. Each job stores its
checkpoint next to its output and resumes from it when restarted with the same ``output_dir``.
"""
