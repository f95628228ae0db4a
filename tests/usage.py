"""Helpers that capture Spark execution metrics for scalability tests."""

from contextlib import contextmanager
from types import SimpleNamespace


@contextmanager
def usage(spark):
    """Yield an object populated on exit with the block's physical plans (`plans`) and stage metrics (`stages`)."""
    sc = spark.sparkContext._jsc.sc()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    sql_status_store = spark._jsparkSession.sharedState().statusStore()
    metrics = SimpleNamespace()
    start_ms = spark._jvm.System.currentTimeMillis()
    first_stage_id = sc.dagScheduler().nextStageId()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    executions = as_java(sql_status_store.executionsList())
    metrics.plans = [
        execution.physicalPlanDescription()
        for execution in executions
        if execution.submissionTime() >= start_ms
    ]
    stage_ids = range(first_stage_id, sc.dagScheduler().nextStageId())
    tracked_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo, stage_ids
    )
    metrics.stages = [
        sc.statusStore().lastStageAttempt(stage_id) for stage_id in tracked_stage_ids
    ]


def get_shuffle_write_bytes(metrics) -> int:
    """Return the total shuffle bytes written across all stages."""
    return sum(stage.shuffleWriteBytes() for stage in metrics.stages)


def count_executed_stages(metrics) -> int:
    """Count executed stages, excluding those skipped because their shuffle output was reused."""
    return sum(stage.numCompleteTasks() > 0 for stage in metrics.stages)


def get_max_task_shuffle_rows(spark, metrics) -> int:
    """Return the maximum number of shuffle records read by a single task."""
    status_store = spark.sparkContext._jsc.sc().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    shuffle_read_stages = (
        stage for stage in metrics.stages if stage.shuffleReadRecords()
    )
    tasks_per_stage = (
        as_java(
            status_store.taskList(stage.stageId(), stage.attemptId(), stage.numTasks())
        )
        for stage in shuffle_read_stages
    )
    return max(
        task.taskMetrics().get().shuffleReadMetrics().recordsRead()
        for tasks in tasks_per_stage
        for task in tasks
    )
