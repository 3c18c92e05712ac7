"""Ingestion and load cost for many small uploads. All uploads here are synthetic test data."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from musterlake.schemas import DROP_SCHEMA
from musterlake.session import settings, create_small_dataframe
from musterlake.sources.restoring import restore_files
from tests.helpers import utc_datetime


def create_uploads_df(
    spark: SparkSession, contents_by_name: dict[str, str | None]
) -> DataFrame:
    return create_small_dataframe(
        spark,
        [
            (name, utc_datetime(2026, 1, 1), text)
            for name, text in contents_by_name.items()
        ],
        DROP_SCHEMA,
    )


def test_restore_to_mounted_directory_matches_remote_without_extra_files(
    spark, tmp_path
):
    session = spark.newSession()
    uploads_df = create_uploads_df(
        session, {"a": "é\r\n", "b": "1\n\n", "c": "no line end", "d": "", "e": None}
    )
    restore_files(uploads_df, str(tmp_path / "a 100% mount"))
    with settings(
        session, {"fs.viewfs.mounttable.store.link./shared": tmp_path.as_uri()}
    ):
        restore_files(uploads_df, "viewfs://store/shared/remote")
    mounted = sorted(path.read_bytes() for path in tmp_path.glob("*mount/restored-*/*"))
    remote = sorted(
        filter(
            None,
            (path.read_bytes() for path in tmp_path.glob("remote/restored-*/part-*")),
        )
    )
    assert (
        mounted
        == remote
        == [b"\n", b"\n", b"1\n\n", b"no line end\n", "é\r\n".encode()]
    )


def test_restoring_new_uploads_does_not_list_existing_files(
    spark, tmp_path, monkeypatch
):
    listed_paths = []
    original_load = DataFrameReader.load

    def load_spy(reader: DataFrameReader, *args, **options) -> DataFrame:
        files_df = original_load(reader, *args, **options)
        listed_paths.extend(
            path for path in files_df.inputFiles() if str(tmp_path) in path
        )
        return files_df

    monkeypatch.setattr(DataFrameReader, "load", load_spy)
    for name, expected_count in (("a", 0), ("b", 0), ("b", 1)):
        restore_files(create_uploads_df(spark, {name: name}), str(tmp_path))
        assert len(listed_paths) == expected_count
    assert sorted(path.read_text() for path in tmp_path.glob("restored-*/part-*")) == [
        "a\n",
        "b\n",
    ]
