"""Reading and writing files. The log lines and broken rows are made up for the tests."""

from itertools import product
from types import SimpleNamespace

import pytest

from chatmood import scratch
from chatmood.sources import filesystem, results, side_files
from chatmood.sources.logs import (
    HiddenLogFilesError,
    LogFolder,
    format_part_name,
    stream_log_folder,
)
from tests.helpers import assert_rows_equal, create_df, collect_sorted_rows, write_files


def list_file_names(folder):
    return [name for name, _ in collect_sorted_rows(folder.files())]


def test_log_folder_reads_only_top_level_txt_files(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "b.txt": "x\ry\r\n\nz",
            "a +%25.txt": "1\n",
            "%5Fc.txt": "",
            "d.log": "no",
            "e.TXT": "no",
        },
    )
    write_files(tmp_path / "old", {"f.txt": "no"})
    folder = LogFolder(spark, str(tmp_path), escaped_names=True)
    assert list_file_names(folder) == ["_c.txt", "a +%.txt", "b.txt"]
    assert_rows_equal(
        folder.lines().drop("line_no"),
        [("b.txt", "x\ry\r"), ("b.txt", ""), ("b.txt", "z"), ("a +%.txt", "1")],
    )


def test_ignores_partition_style_subdirectories(spark, tmp_path):
    write_files(tmp_path / "my logs" / "year=2022", {"b.txt": "no"})
    folder = LogFolder(spark, write_files(tmp_path / "my logs", {"a.txt": "yes"}))
    assert list_file_names(folder) == ["a.txt"]
    assert_rows_equal(folder.lines().select("raw_line"), [("yes",)])


def test_opens_only_selected_files(spark, tmp_path):
    write_files(
        tmp_path,
        {"a.txt": "kept", "b.gz": "opening this would fail, as it is not compressed"},
    )
    folder = LogFolder(spark, str(tmp_path), suffix="")
    assert_rows_equal(
        folder.lines(folder.first_files(1)).select("raw_line"), [("kept",)]
    )
    assert_rows_equal(folder.lines([]).select("raw_line"), [])


def test_file_names_are_treated_literally(spark, tmp_path):
    names = ["p%41-1.txt", "pA-1.txt", "q[a]*{b,c}?\\ +é.txt", "qa.txt"]
    folder = LogFolder(
        spark, write_files(tmp_path / "logs [new]", {name: name for name in names})
    )
    for lines_df in (folder.lines(), folder.lines(folder.first_files(4))):
        assert_rows_equal(lines_df.drop("line_no"), zip(names, names, strict=True))


def test_multipart_log_is_read_as_one_file(spark, tmp_path):
    parts = {
        format_part_name("%5Fa.txt", part_number): f"{part_number}a\n{part_number}b\n"
        for part_number in (0, 2, 10)
    }
    logs_dir = write_files(
        tmp_path, parts | {"%25part1-b.txt": "no part", "b.txt": "last"}
    )
    folder = LogFolder(spark, logs_dir, escaped_names=True)
    assert list_file_names(folder) == ["%part1-b.txt", "_a.txt", "b.txt"]
    lines = (
        folder.lines(folder.first_files(2)).orderBy("file_name", "line_no").collect()
    )
    assert [line.raw_line for line in lines] == [
        "no part",
        "0a",
        "0b",
        "2a",
        "2b",
        "10a",
        "10b",
    ]
    assert len(set(list_file_names(LogFolder(spark, logs_dir)))) == 5


def test_hidden_log_files_raise_error_listing_their_names(spark, tmp_path):
    write_files(tmp_path / "_folder.txt", {})
    logs_dir = write_files(
        tmp_path, {"a-1.txt": "read", "_SUCCESS": "", "_notes.md": "no log"}
    )
    assert list_file_names(LogFolder(spark, logs_dir)) == ["a-1.txt"]
    write_files(tmp_path, {"_x-1.txt": "lost", ".y-1.txt": "lost"})
    for open_folder in (
        lambda: LogFolder(spark, logs_dir),
        lambda: stream_log_folder(spark, logs_dir, 1),
    ):
        with pytest.raises(HiddenLogFilesError, match=r"\.y-1\.txt, _x-1\.txt\."):
            open_folder()


def test_channel_metadata_columns_are_read_from_header(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "m.csv": 'Average viewers,Channel,Note\r\n"1,200",Alpha,"say ""hi"" \\"\r\n,BETA,\r\n'
        },
    )
    metadata_df = side_files.read_channel_metadata(spark, str(tmp_path / "m.csv"))
    assert metadata_df.columns == ["average_viewers", "channel", "Note"]
    assert_rows_equal(
        metadata_df, [("1,200", "Alpha", 'say "hi" \\'), (None, "BETA", None)]
    )


def test_read_emote_lists_preserves_embedded_semicolons_and_quotes(spark, tmp_path):
    write_files(
        tmp_path, {"e.csv": "a;['Pog', 'o,o']\nb;\"[';)', \"\":'(\"\"]\"\n;[]\nc;\n"}
    )
    assert_rows_equal(
        side_files.read_emote_lists(spark, str(tmp_path / "e.csv")),
        [("a", "['Pog', 'o,o']"), ("b", "[';)', \":'(\"]"), (None, "[]"), ("c", None)],
    )


@pytest.mark.parametrize(("header", "index"), [(False, False), (True, True)])
def test_csv_round_trips_special_characters(spark, tmp_path, header, index):
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product('a"\\\x00,\r\n #\ufeff', repeat=length)
    ]
    rows = [
        (text, [text, "x"], 0.1 * i, text)
        for i, text in enumerate([*texts, "null", "NaN", None])
    ]
    schema = "text string, entries array<string>, figure double, `last.one` string"
    df = create_df(spark, schema, [*rows, (None, None, None, None), ("", [], None, "")])
    results.write_csv(df, str(tmp_path / "out"), header, index)
    assert collect_sorted_rows(
        results.read_csv(spark, str(tmp_path / "out"), schema, header)
    ) == collect_sorted_rows(df)


def test_csv_preserves_byte_order_mark_at_start_of_part_file(spark, tmp_path):
    df = create_df(
        spark,
        "message string, n int",
        [("\ufeffhi Pog", 1), ("\ufeff", None), ("\ufeff\ufeff", 3)],
    )
    results.write_csv(df.repartition(3), str(tmp_path), header=False)
    assert collect_sorted_rows(
        results.read_csv(spark, str(tmp_path), df.schema, header=False)
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize(
    "content",
    [
        ",emote,n\n1,Pog,3\n",
        'n,"",emote\n3,x,Pog\n',
        "\ufeffn,note,emote\r\n3,,Pog\r\n",
    ],
)
def test_csv_columns_are_resolved_by_name(spark, tmp_path, content):
    path = write_files(tmp_path, {"r.csv": content})
    assert_rows_equal(
        results.read_csv(spark, path, "emote string, n int"), [("Pog", 3)]
    )
    with pytest.raises(results.MissingColumnsError, match="lacks the columns mean"):
        results.read_csv(spark, path, "emote string, mean double")


def test_rejects_csv_files_with_mismatched_headers(spark, tmp_path):
    path = write_files(tmp_path, {"a.csv": "x,y\n1,2\n", "b.csv": "y,x\n2,1\n"})
    with pytest.raises(Exception, match="header does not conform"):
        results.read_csv(spark, path, "x int, y int").collect()


def test_json_allows_null_fields_and_rejects_missing_fields(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "a.json": '{"emote": "x", "mean": null}\n\n',
            "b.json": '{"emote": "y", "avg": 0.5}\n',
        },
    )
    schema = "emote string, mean double"
    assert_rows_equal(
        results.read_json_lines(spark, str(tmp_path / "a.json"), schema), [("x", None)]
    )
    with pytest.raises(Exception, match="b.json lacks the fields mean"):
        results.read_json_lines(spark, str(tmp_path), schema).select("emote").collect()


def test_unions_json_shards_and_rejects_malformed_shard(spark, tmp_path):
    write_files(
        tmp_path,
        {"a.json": '{"n": 1}\n', "b.json": '{"n": 1}\n{"n": 2}\n', "c.json": '{"n": '},
    )
    shards = [str(tmp_path / name) for name in ("a.json", "b.json", "c.json")]
    assert_rows_equal(
        results.read_json_lines(spark, shards[:2], "n int"), [(1,), (1,), (2,)]
    )
    with pytest.raises(Exception, match="c.json"):
        results.read_json_lines(spark, shards, "n int").collect()


def test_rejects_output_path_containing_input_path(spark):
    filesystem.validate_output_path(spark, "/data/logs2", "/data/logs")
    for output_path in ("/data/logs/", "file:/data", "/data/other/../logs"):
        with pytest.raises(ValueError, match="would overwrite"):
            filesystem.validate_output_path(spark, "/data/logs", output_path)


def test_overwrites_only_previous_output(spark, tmp_path):
    for num_rows in (5, 2):
        results.write_json_lines(spark.range(num_rows), str(tmp_path))
    assert spark.read.json(str(tmp_path)).count() == 2
    write_files(tmp_path, {"notes.txt": "keep me"})
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            results.write_csv(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_cluster_requires_shared_dir_config():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.SHARED_DIR_CONFIG_KEY):
        scratch.get_shared_dir(cluster_session)
    cluster_session.conf[scratch.SHARED_DIR_CONFIG_KEY] = "hdfs:///shared"
    assert scratch.get_shared_dir(cluster_session) == "hdfs:///shared"


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = filesystem.qualify_path(spark, scratch.get_shared_dir(spark))
    paths = scratch.materialize(spark.range(3)).inputFiles()
    assert paths and all(
        filesystem.qualify_path(spark, path).startswith(shared_dir) for path in paths
    )


def test_release_deletes_only_materialized_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "own"))
    external_df = spark.read.parquet(str(tmp_path / "own"))
    materialized_df = scratch.materialize(spark.range(3))
    [path, *_] = materialized_df.inputFiles()
    scratch.release_materialized(external_df, materialized_df.where("id > 0"))
    assert external_df.count() == materialized_df.count() == 3
    scratch.release_materialized(materialized_df)
    assert not filesystem.glob(spark, path)
