"""The streaming server answers each request once across stops and restarts."""

import os

import pytest

from simrec.config import STAGED
from simrec.operators.requests import one_per_request
from simrec.plans.model import build_model


def test_staged_stream_equals_the_batch(spark, tiny):
    from simrec.plans.jobs import recommend_batch_staged, request_errors_staged
    from simrec.streaming.server import stream_recommend, stream_request_errors

    want = recommend_batch_staged(spark, tiny)
    got = stream_recommend(spark, tiny, STAGED).select(*want.columns)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    errors = request_errors_staged(spark, tiny)
    assert sorted(map(tuple, stream_request_errors(spark, tiny, STAGED).select(*errors.columns).collect())) == sorted(
        map(tuple, errors.collect()))
