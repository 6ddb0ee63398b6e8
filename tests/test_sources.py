"""Readers and writers of files, external tables and topics."""

from __future__ import annotations

import uuid

import pytest

from boletim.sinks.topics import as_messages, publish


def test_messages_are_keyless_binary_values(spark):
    values = spark.createDataFrame([('{"a":1}',)], "value string")
    row = as_messages(values, "Deaths_Total").first()
    assert row.key is None and bytes(row.value) == b'{"a":1}' and row.topic == "Deaths_Total"


def test_publish_needs_a_target(spark):
    values = spark.createDataFrame([("x",)], "value string")
    with pytest.raises(ValueError):
        publish(values, "t")
