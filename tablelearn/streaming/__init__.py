"""Structured Streaming versions of the jobs that process continuously arriving data."""

from tablelearn.streaming.jobs import (
    stream_call_upserts,
    stream_classify_flowers,
    stream_classify_titles,
    stream_daily_hit_ratio,
    stream_income_means,
    stream_lead_files,
    stream_score_images,
)

__all__ = [
    "stream_call_upserts",
    "stream_classify_flowers",
    "stream_classify_titles",
    "stream_daily_hit_ratio",
    "stream_income_means",
    "stream_lead_files",
    "stream_score_images",
]
