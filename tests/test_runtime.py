"""Test checkpoint directory configuration and result correctness after task retries."""

from unittest.mock import Mock

import pytest
from pyspark import TaskContext

from tallyframe import runtime
from tallyframe.operators.ranking import with_row_number, with_rank


def mock_cluster_session(**conf):
    context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=context, conf=conf)


def test_checkpoint_dir_is_read_from_session_config():
    session = mock_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared"})
    runtime.get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(mock_cluster_session())


def inject_first_attempt_failure(df):
    """Return the same rows, failing each task's first attempt after it yields all its batches."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    return df.mapInArrow(yield_then_fail_once, df.schema)


@pytest.mark.usefixtures("as_at_scale")
def test_counts_row_numbers_and_ranks_are_exact_after_task_retries(spark):
    df = spark.range(3000).selectExpr("id", "greatest(id - 999, 0) as score")
    assert runtime.checkpoint_and_count(inject_first_attempt_failure(df))[1] == 3000
    numbered_df = with_row_number(
        inject_first_attempt_failure(df.orderBy("id")), "position"
    )
    assert [row.position - row.id for row in numbered_df.collect()] == [1] * 3000
    ranks = sorted(
        row.rank
        for row in with_rank(
            inject_first_attempt_failure(df), ["score"], "rank"
        ).collect()
    )
    assert ranks == [1] * 1000 + list(range(1001, 3001))


def test_cloned_session_inherits_config_and_overrides_shuffle_partitions(
    spark, configure
):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    sessions = spark, runtime.session_with_partitions(spark, 3)
    assert [x.conf.get("spark.sql.shuffle.partitions") for x in sessions] == ["8", "3"]
    assert {x.conf.get("spark.sql.session.timeZone") for x in sessions} == {
        "Asia/Tokyo"
    }
