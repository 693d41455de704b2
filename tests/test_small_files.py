"""Many small logs in a session with Spark's default settings. The chat lines are made up for the tests."""

import pyarrow.parquet as pq
import pytest
from chatmood.sources.logs import (
    LogFolder,
    format_part_name,
    read_merged_logs,
    read_raw_lines,
)
from tests.helpers import (
    assert_rows_equal,
    make_log_line,
    collect_sorted_rows,
    override_spark_conf,
    write_files,
)

N_FILES = 400
FILE_SCAN_CONFIG_KEYS = (
    "spark.sql.files.openCostInBytes",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)


@pytest.fixture
def surplus_tasks(spark, request):
    """Yield a function returning the highest task count of any stage in the test so far, minus two tasks per core."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def count_surplus_tasks():
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(request.node.name))
        stages = [
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        ]
        return (
            max(stage.numTasks for stage in stages if stage) - 2 * sc.defaultParallelism
        )

    sc.setLocalProperty("spark.jobGroup.id", request.node.name)
    with override_spark_conf(
        spark,
        dict.fromkeys(FILE_SCAN_CONFIG_KEYS, "1")
        | {"spark.sql.files.maxPartitionBytes": "16m"},
    ):
        for key in FILE_SCAN_CONFIG_KEYS:
            spark.conf.unset(key)
        yield count_surplus_tasks
        assert not set(FILE_SCAN_CONFIG_KEYS) & set(spark.conf.getAll)
    sc.setLocalProperty("spark.jobGroup.id", None)


@pytest.fixture
def logs(tmp_path):
    return write_files(
        tmp_path / "logs",
        {f"a-{n}.txt": make_log_line("a", "ann", "nice") for n in range(N_FILES)},
    )


@pytest.mark.parametrize("small_bytes", [0, 6, 1000])
def test_whole_file_reads_match_line_reader(spark, tmp_path, monkeypatch, small_bytes):
    monkeypatch.setattr("chatmood.sources.logs._SMALL_LOG_BYTES", small_bytes)
    texts = [
        "",
        "\n",
        "\n\n",
        "a",
        "x\ry\r\n\nz",
        "\ufeff",
        "\ufeff\n",
        "\ufeff\ufeffa\n\ufeffb\n",
        "é\0\u2028\x85\n\r",
    ]
    names = [
        "q[a]*{b,c}?\\ +é.txt",
        "%5Fa%2Etxt",
        format_part_name("1.txt", 2),
        "other.log",
        "other.txt.gz",
    ]
    contents = {f"{i}.txt": text for i, text in enumerate(texts)} | {
        name: name for name in names
    }
    logs_dir = write_files(tmp_path / "logs [new]", contents)
    write_files(
        tmp_path / "logs [new]" / "year=2022",
        {"old.txt": "no", "older.txt": "not read either"},
    )
    for escaped_names in (False, True):
        expected_df = (
            LogFolder(spark, logs_dir, escaped_names=escaped_names)
            .lines()
            .select("raw_line")
        )
        assert_rows_equal(
            read_raw_lines(spark, logs_dir, escaped_names),
            collect_sorted_rows(expected_df),
        )


def test_reading_merged_logs_avoids_one_task_per_channel(
    spark, tmp_path, surplus_tasks
):
    for i in range(N_FILES):
        write_files(tmp_path / f"channel=c{i}", {"part-00000-a.txt": "line\n"})
    assert_rows_equal(
        read_merged_logs(spark, str(tmp_path)),
        [(f"c{i}", 1, "line") for i in range(N_FILES)],
    )
    assert surplus_tasks() <= 0
