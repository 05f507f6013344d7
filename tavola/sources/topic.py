"""Subscribing to the order topic.

In production the topic is a Kafka-protocol broker reached with SASL/PLAIN
over TLS (for example a managed cloud event service with a Kafka endpoint).
Offline, the same record layout is read from Parquet files with Spark's file
stream source.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Broker client settings of the ingestion job: request and session timeouts in
# milliseconds, at most 50,000 records per micro-batch, start at the earliest
# record and skip records that expired instead of failing.
REQUEST_TIMEOUT_MS = 60_000
SESSION_TIMEOUT_MS = 30_000
MAX_OFFSETS_PER_TRIGGER = 50_000


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-protocol topic reached over SASL/PLAIN with TLS.

    ``secret`` is the connection secret (for a managed service, typically its
    connection string, sent with the user name ``$ConnectionString``); the
    caller supplies it, for example from a secret store.
    """

    bootstrap_servers: str
    topic: str
    secret: str | None
    username: str = "$ConnectionString"
    max_offsets_per_trigger: int = MAX_OFFSETS_PER_TRIGGER
    # Spark tasks to split the topic's partitions into, so parsing runs on more
    # cores than the topic has partitions, without a shuffle.
    min_partitions: int | None = None

    def options(self) -> dict[str, str]:
        if not self.secret:
            raise ValueError(f"no connection secret given for topic {self.topic!r}")
        jaas = (
            "org.apache.kafka.common.security.plain.PlainLoginModule required "
            f'username="{self.username}" password="{self.secret}";'
        )
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.topic,
            "kafka.sasl.mechanism": "PLAIN",
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.jaas.config": jaas,
            "kafka.request.timeout.ms": str(REQUEST_TIMEOUT_MS),
            "kafka.session.timeout.ms": str(SESSION_TIMEOUT_MS),
            "maxOffsetsPerTrigger": str(self.max_offsets_per_trigger),
            "failOnDataLoss": "false",
            "startingOffsets": "earliest",
            **({"minPartitions": str(self.min_partitions)} if self.min_partitions else {}),
        }

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return spark.readStream.format("kafka").options(**self.options()).load()

    def read_batch(self, spark: SparkSession) -> DataFrame:
        opts = {k: v for k, v in self.options().items() if k != "maxOffsetsPerTrigger"}
        return spark.read.format("kafka").options(**opts).option("endingOffsets", "latest").load()
