"""Incremental updates of scores, features and drift metrics.

No watermarks are set, so late rows are never dropped and the stored results always match a batch
computation over all data received. Each job resumes from its checkpoint without losing or
duplicating rows.
"""

from riskframe.streaming.deliveries import IncrementalPosFeatures
from riskframe.streaming.drift import frozen_baseline, stream_drift
from riskframe.streaming.payments import stream_payment_features
from riskframe.streaming.sinks import append_stream, upsert_stream

__all__ = [
    "IncrementalPosFeatures",
    "append_stream",
    "frozen_baseline",
    "stream_drift",
    "stream_payment_features",
    "upsert_stream",
]
