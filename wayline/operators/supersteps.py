"""Pregel-style message passing for iterative graph algorithms.

Algorithms checkpoint their vertex state after each superstep, which bounds both the query plan size and the
recomputation needed after an executor failure.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, count, expr

from wayline.execution import cached
from wayline.operators.joins import fits_broadcast, prepare_lookup_table
from wayline.storage import checkpoint

EDGES_PER_SALT_BUCKET = 500_000

# Maps state keyed by ``id`` to one message per outgoing edge, with the edge's columns and its destination as ``id``.
SendMessages = Callable[[DataFrame], DataFrame]


@contextmanager
def sending_along(edges: DataFrame) -> Iterator[SendMessages]:
    """Materialize the edges and yield a function that, within the context, sends messages without reshuffling edges.

    Small edge tables are broadcast. Larger ones are repartitioned once and cached, with high-degree source vertices
    salted to spread their edges across tasks.
    """
    edges_df = checkpoint(edges)
    if fits_broadcast(edges_df):
        yield lambda state: _key_by_destination(
            _key_by_source(state).join(broadcast(edges_df), "src")
        )
        return
    bucket_counts = edges_df.groupBy("src").agg(
        ceil(count("*") / EDGES_PER_SALT_BUCKET).alias("lanes")
    )
    hot_keys = prepare_lookup_table(bucket_counts.filter("lanes > 1"))

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        return (
            df.join(hot_keys, "src", "left")
            .fillna(1, "lanes")
            .withColumn("lane", expr(salt_sql))
            .drop("lanes")
        )

    with cached(
        add_salt(edges_df, "pmod(xxhash64(dst), lanes)").repartition("src", "lane")
    ) as salted_edges:

        def send_messages(state: DataFrame) -> DataFrame:
            replicated_state = add_salt(
                _key_by_source(state), "explode(sequence(0, lanes - 1))"
            )
            return _key_by_destination(
                salted_edges.join(
                    replicated_state.hint("shuffle_hash"), ["src", "lane"]
                )
            )

        yield send_messages


def _key_by_source(state: DataFrame) -> DataFrame:
    return state.withColumnRenamed("id", "src")


def _key_by_destination(messages: DataFrame) -> DataFrame:
    return messages.drop("src", "lane").withColumnRenamed("dst", "id")
