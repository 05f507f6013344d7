"""Broker options of the order topic."""

import pytest

from tavola.sources.topic import KafkaTopic


def test_options_carry_the_ingestion_settings():
    # Made-up broker address and secret, for the test only.
    opts = KafkaTopic("broker.example:9093", "orders", "not-a-real-secret", min_partitions=64).options()
    assert opts["subscribe"] == "orders"
    assert opts["maxOffsetsPerTrigger"] == "50000"
    assert opts["startingOffsets"] == "earliest" and opts["failOnDataLoss"] == "false"
    assert opts["kafka.request.timeout.ms"] == "60000" and opts["kafka.session.timeout.ms"] == "30000"
    assert opts["kafka.security.protocol"] == "SASL_SSL" and opts["kafka.sasl.mechanism"] == "PLAIN"
    assert opts["kafka.sasl.jaas.config"].startswith("org.apache.kafka.common.security.plain.PlainLoginModule")
    assert opts["minPartitions"] == "64"


def test_missing_secret_is_refused():
    with pytest.raises(ValueError):
        KafkaTopic("broker.example:9093", "orders", None).options()
