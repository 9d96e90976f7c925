"""Helpers for collecting Spark execution metrics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def rows_read(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that, once the block exits, returns how many rows it read from storage."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_input_records_by_stage(after_stage_id: int) -> dict[int, int]:
        jvm_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages_newest_first = jvm_context.statusStore().stageList(
            None, False, False, no_quantiles, []
        )
        stages = stages_newest_first.iterator()
        counts = {}
        while stages.hasNext() and (stage := stages.next()).stageId() > after_stage_id:
            counts[stage.stageId()] = stage.inputRecords()
        return counts

    first_stage_id = jvm_context.dagScheduler().nextStageId()
    counts = {}
    yield lambda: sum(counts.values())
    counts.update(get_input_records_by_stage(first_stage_id - 1))
