"""Tests for the contents of the published snapshot document."""

from __future__ import annotations

import json
import zlib

import pytest
from fibregrade.plans.snapshot import SNAPSHOT_DOCUMENT_SQL
from fibregrade.plans.steps.publishing import keyed_document
from tests.support import query


def test_keyed_document_contains_all_records(spark, sources):
    ((_, data),) = keyed_document(spark, sources["awkward"]).collect()
    expected = sorted(query(sources["awkward"], SNAPSHOT_DOCUMENT_SQL))
    assert list(json.loads(data).items()) == [
        (key, json.loads(text)) for key, text in expected
    ]


# Synthetic snapshot document.
VALID_SNAPSHOT_JSON = '{"meta":{},\n "data":{"p00001":{"tr":"A"},"p00002":{"tr":"B"}}}'
