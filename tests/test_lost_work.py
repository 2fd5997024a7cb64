"""Results are unchanged when shuffle output is lost and recomputed, as after an executor failure."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession
from pyspark.sql.functions import desc

from halfstar.operators.joins import lookup_join
from halfstar.operators.ordering import add_row_number
from halfstar.operators.split import stratified_split
from tests.compare import rows_of


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister one map output of each new shuffle and yield the set of recomputed shuffle IDs."""
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    server_id = spark_env.blockManager().shuffleServerId()
    lost = set()
    recomputed = set()
    stop_event = Event()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    def is_complete(shuffle_id: int) -> bool:
        missing = tracker.findMissingPartitions(shuffle_id)
        has_output = tracker.getNumAvailableOutputs(shuffle_id) > 0
        return has_output and missing.isDefined() and missing.get().isEmpty()

    def drop_map_outputs(existing_ids: set[int]) -> None:
        while not stop_event.wait(0.002):
            for shuffle_id in filter(
                is_complete, get_shuffle_ids() - existing_ids - recomputed
            ):
                if shuffle_id in lost:
                    recomputed.add(shuffle_id)
                else:
                    tracker.unregisterMapOutput(shuffle_id, 0, server_id)
                    lost.add(shuffle_id)

    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(drop_map_outputs, get_shuffle_ids())
        try:
            yield recomputed
        finally:
            stop_event.set()
        future.result()


def test_salted_join_ranking_and_split_recover_from_shuffle_loss(spark, as_if_large):
    def run_pipeline() -> list[tuple]:
        df = spark.range(30_000, numPartitions=12).selectExpr(
            "if(id % 3 = 0, 0, id % 500) AS key", "double(id % 7) AS rating"
        )
        lookup_df = spark.range(500).selectExpr("id AS key", "hex(id) AS name")
        split_df = stratified_split(lookup_join(df, ["key"], lookup_df), seed=1)
        counts = split_df.groupBy("name", "rating", "held").count()
        return rows_of(
            add_row_number(counts, [desc("count"), "name", "rating"], by=["held"])
        )

    baseline = run_pipeline()
    with losing_shuffle_output(spark) as recomputed:
        assert run_pipeline() == baseline
    assert len(recomputed) >= 5
