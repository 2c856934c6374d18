from contextlib import ExitStack
from pathlib import Path
from threading import Barrier, Event
from urllib.parse import urlparse

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from feedloom.session import default_settings, run_concurrently
from feedloom.sources.scratch import (
    IterationTables,
    materialize,
    materialize_with_metrics,
    releases_scratch,
    temporary_scratch,
)


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_scratch_files_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_temporary_scratch_deletes_only_files_written_in_its_scope(spark):
    existing_files = get_input_files(materialize(spark.range(3)))
    with temporary_scratch(spark):
        outer_files = get_input_files(materialize(spark.range(3)))
        with temporary_scratch(spark):
            inner_files = get_input_files(materialize(spark.range(3)))
        assert all(path.exists() for path in outer_files) and not any(
            path.exists() for path in inner_files
        )
    assert all(path.exists() for path in existing_files) and not any(
        path.exists() for path in outer_files
    )


def test_jobs_and_iterations_clean_up_intermediate_tables(spark):
    intermediate_files = []

    @releases_scratch
    def run_job(df):
        intermediate_files.extend(get_input_files(df := materialize(df)))
        return df

    assert run_job(spark.range(3)).count() == 3 and not any(
        path.exists() for path in intermediate_files
    )
    with IterationTables() as tables:
        first_df, second_df = (
            tables.write(spark.range(3), F.count("*"))[0] for _ in range(2)
        )
        tables.keep_only(second_df)
        assert second_df.count() == 3 and not any(
            path.exists() for path in get_input_files(first_df)
        )
    assert not any(path.exists() for path in get_input_files(second_df))


@pytest.mark.parametrize(("size", "expected"), [(0, [0, None]), (5, [5, 10])])
def test_metrics_are_collected_during_write(spark, size, expected):
    df, metrics = materialize_with_metrics(spark.range(size), F.count("*"), F.sum("id"))
    assert (df.count(), metrics) == (size, expected)


def test_metrics_are_recomputed_when_observation_times_out(spark, monkeypatch):
    test_finished = Event()
    monkeypatch.setattr(
        Observation, "get", property(lambda _: test_finished.wait(30) and {})
    )
    monkeypatch.setattr("feedloom.sources.scratch._OBSERVATION_WAIT_SECONDS", 0.1)
    assert materialize_with_metrics(spark.range(5), F.sum("id"))[1] == [10]
    test_finished.set()


def test_default_settings_preserve_session_config_and_are_unset_on_exit(spark):
    configured_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    with default_settings(
        spark, {"spark.sql.shuffle.partitions": "99", "spark.feedloom.example": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == configured_partitions
        assert spark.conf.get("spark.feedloom.example") == "on"
    assert spark.conf.get("spark.feedloom.example", None) is None


def test_default_settings_persist_until_last_overlapping_context_exits(spark):
    with ExitStack() as first, ExitStack() as second:
        for stack in (first, second):
            stack.enter_context(
                default_settings(spark, {"spark.feedloom.example": "on"})
            )
        first.close()
        assert spark.conf.get("spark.feedloom.example") == "on"
    assert spark.conf.get("spark.feedloom.example", None) is None


def test_actions_run_concurrently_and_finish_before_error_is_raised(spark):
    start_barrier, counts = Barrier(2, timeout=30), []

    def fail():
        start_barrier.wait()
        raise OSError("made to fail")

    def count_rows():
        start_barrier.wait()
        counts.append(spark.range(3).count())

    with pytest.raises(OSError, match="made to fail"):
        run_concurrently(spark, fail, count_rows)
    assert counts == [3]
