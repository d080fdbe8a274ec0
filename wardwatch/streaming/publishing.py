"""Streaming job that publishes readings to a topic as they arrive."""

from pyspark.sql import DataFrame

from wardwatch.plans.publishing import print_status, publish
from wardwatch.sources.topics import Topic
from wardwatch.streaming.subscription import Subscription


def publish_stream(
    subscription: Subscription,
    metric_codes: DataFrame,
    topic: Topic,
    checkpoint: str,
    log: bool = False,
) -> None:
    """Publish each batch of readings to `topic`, printing its status lines if `log` is set.

    Delivery is at-least-once: a batch interrupted by a crash is resent, so consumers may see
    duplicates.
    """

    def write_batch(batch: DataFrame, batch_label: str) -> None:
        publish(batch, metric_codes, topic)
        if log:
            print_status(batch)

    subscription.run(lambda df: df, write_batch, checkpoint)
