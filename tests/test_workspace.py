import threading
from contextlib import ExitStack
from types import SimpleNamespace

import pytest

from tallyhouse.concurrency import run_concurrently
from tallyhouse.session import default_settings, compute_shuffle_settings
from tallyhouse.sources.filesystem import Location
from tallyhouse.workspace import (
    SHARED_FOLDER_SETTING,
    materialize,
    materialize_steps,
    materialized,
    get_shared_folder,
)
from tests.support import assert_rows, settings


def test_materialize_writes_to_configured_shared_folder(spark, tmp_path):
    core_settings_allowed = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"
    }
    with settings(spark, core_settings_allowed):
        with settings(spark, {SHARED_FOLDER_SETTING: str(tmp_path)}):
            materialized_df = materialize(spark.range(3), "numbers")
    assert_rows(materialized_df, [(0,), (1,), (2,)])
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())


def test_materialized_deletes_only_its_own_files_on_exit(spark):
    existing_df = materialize(spark.range(2), "numbers")
    with materialized(spark.range(3), "numbers") as temp_df:
        files = temp_df.inputFiles()
        assert temp_df.count() == 3
    assert files and not any(Location(spark, file).exists() for file in files)
    assert existing_df.count() == 2


def test_nested_steps_keep_only_final_result_and_existing_tables(spark):
    existing_df = materialize(spark.range(2), "numbers")
    files = {}

    def run_inner_steps():
        numbers_df = materialize(spark.range(3), "numbers")
        files["step"] = numbers_df.inputFiles()[0]
        return numbers_df

    def run_outer_steps():
        numbers_df = materialize_steps(spark, run_inner_steps, "inner")
        files["inner"] = numbers_df.inputFiles()[0]
        assert not Location(spark, files["step"]).exists()
        return numbers_df.union(existing_df)

    assert_rows(
        materialize_steps(spark, run_outer_steps, "outer"),
        [(0,), (1,), (2,), (0,), (1,)],
    )
    assert not Location(spark, files["inner"]).exists()
    assert existing_df.count() == 2


def test_failed_steps_clean_up_tables_and_reset_workspace(spark):
    files = []

    def materialize_and_fail():
        files.extend(materialize(spark.range(3), "numbers").inputFiles())
        raise KeyError

    with pytest.raises(KeyError):
        materialize_steps(spark, materialize_and_fail, "never")
    assert files and not any(Location(spark, file).exists() for file in files)
    assert "/work-" not in materialize(spark.range(1), "numbers").inputFiles()[0]


def test_existing_folder_is_never_deleted(spark, tmp_path):
    with pytest.raises(FileExistsError), Location(
        spark, str(tmp_path)
    ).created_briefly():
        pass
    assert tmp_path.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[3,2,1024]"])
def test_cluster_does_not_fall_back_to_local_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_default_settings_respect_session_values_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None


@pytest.mark.parametrize(
    ("size", "partitions"), [(0, 200), (2**40, 8192), (2**50, 200_000)]
)
def test_shuffle_partitions_scale_with_input_size(size, partitions):
    assert compute_shuffle_settings(size) == {
        "spark.sql.shuffle.partitions": str(partitions)
    }


def test_actions_run_concurrently_and_return_results_in_order(spark):
    barrier = threading.Barrier(2, timeout=60)

    def wait_and_return(result: str) -> str:
        barrier.wait()
        return result

    assert run_concurrently(
        spark, lambda: wait_and_return("a"), lambda: wait_and_return("b")
    ) == ["a", "b"]


def test_action_exception_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_default_setting_persists_until_last_overlapping_context_exits(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    with ExitStack() as first_context:
        first_context.enter_context(default_settings(spark, {key: "5"}))
        with default_settings(spark, {key: "5"}):
            first_context.close()
            assert spark.conf.get(key, None) == "5"
    assert spark.conf.get(key, None) is None
