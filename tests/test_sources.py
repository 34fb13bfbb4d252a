from datetime import datetime
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewright.plans.surfaces import write_decile_surfaces
from tablewright.runtime import collect_bounded
from tablewright.sources import files, tables, workspace
from tablewright.sources.stata import read_stata_folder
from tablewright.sources.tables import BatchCommitLog
from tests.odd_tables import NAN, to_stata_bytes
from tests.support import assert_rows_equal

POST_SCHEMA = "tweet string, username string, posted_at timestamp_ntz"
NOON = datetime(2018, 10, 1, 12)


def test_append_creates_table_and_rejects_oversized_rows_without_truncation(
    spark, table
):
    name = workspace.unique_name("posts")
    oversized = [("x" * 280 + " ", "ann", NOON), (None, "n" * 21, NOON)]
    assert_rows_equal(
        tables.append_rows(
            table(POST_SCHEMA, ("😀" * 280, None, NOON), *oversized), name
        ),
        oversized,
    )
    tables.append_rows(table(POST_SCHEMA, ("later", "bo", None)), name)
    assert_rows_equal(
        tables.read_table(spark, name),
        [(NOON, None, "😀" * 280), (None, "bo", "later")],
    )
    assert_rows_equal(
        tables.read_table(spark, name, "SELECT count(username) FROM {table}"), [(1,)]
    )


def test_append_enforces_varchar_lengths_declared_in_sql(spark, table):
    name = workspace.unique_name("notes")
    spark.sql(f"CREATE TABLE {name} (note VARCHAR(3)) USING parquet")
    assert_rows_equal(
        tables.append_rows(table("note string", ("abc",), ("abcd",)), name), [("abcd",)]
    )


def test_drain_truncates_table_and_recovers_from_failure_without_data_loss(
    spark, table, tmp_path, monkeypatch
):
    name = tables.create_staging_table(spark, str(tmp_path), "x int")
    tables.append_rows(table("x int", (1,), (1,), (None,)), name)
    original_sql = spark.sql
    folder = f"{tmp_path}/a b's"

    def fail_on_truncate(statement, *args):
        if statement.startswith("TRUNCATE"):
            raise OSError("stopped")
        return original_sql(statement, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(spark, "sql", fail_on_truncate)
        tables.drain_table(spark, name, folder)
    tables.append_rows(table("x int", (1,)), name)
    drain_result = tables.drain_table(spark, name, folder)
    location = tables.ParquetTable.named(spark, name).location
    assert (
        drain_result.rows_left == 0
        and spark.read.schema("x int").parquet(location).isEmpty()
    )
    assert tables.drain_table(
        spark, tables.create_staging_table(spark, str(tmp_path), "x int")
    ).rows.isEmpty()

    tables.append_rows(table("x int", (2,)), name)
    assert_rows_equal(tables.read_table(spark, name), [(2,)])
    spark.sql(f"DROP TABLE {name}")
    assert_rows_equal(drain_result.rows, [(1,), (1,), (1,), (None,)])


def test_drain_supports_partitioned_tables_and_rejects_external_tables(
    spark, table, tmp_path
):
    df, partitioned_table, external_table = table(
        "x int, day int", (1, 1), (2, 2)
    ), *map(workspace.unique_name, "ab")
    df.write.partitionBy("day").saveAsTable(partitioned_table)
    assert_rows_equal(tables.drain_table(spark, partitioned_table).rows, df.collect())
    df.write.saveAsTable(external_table, path=f"{tmp_path}/rows")
    with pytest.raises(ValueError, match="not a managed table"):
        tables.drain_table(spark, external_table)
    assert (
        spark.table(partitioned_table).isEmpty()
        and spark.table(external_table).count() == 2
    )


def test_commit_log_recovers_interrupted_load_without_duplicates(
    spark, tmp_path, monkeypatch
):
    df = spark.range(0, 100, numPartitions=4).select(
        F.nullifzero(F.col("id") % 3).alias("x")
    )
    folder = tmp_path / "rows"
    for batch_id in range(4):
        BatchCommitLog(spark, f"{tmp_path}/journal").append({}, {"number": batch_id})
    with monkeypatch.context() as patch:
        patch.setattr(files, "move_parts", lambda *paths: [])
        BatchCommitLog(spark, f"{tmp_path}/journal").append(
            {str(folder): df}, {"number": 4}
        )
    # Simulate a failure after one of the four part files has been moved.
    folder.mkdir()
    (part_file := next(tmp_path.glob("journal/*/part-*"))).rename(
        folder / part_file.name
    )

    for commit_log in (BatchCommitLog(spark, f"{tmp_path}/journal") for _ in range(2)):
        assert (commit_log.n_batches, commit_log.last_note) == (5, {"number": 4})
        assert_rows_equal(spark.read.parquet(str(folder)), df.collect())


def test_read_stata_folder_handles_mixed_schemas_and_corrupt_files(spark, tmp_path):
    # The corrupt files are synthetic. Byte values above 100 are Stata's missing-value codes.
    int8_file = to_stata_bytes(pd.DataFrame({"IQ": pd.Series([7, 8], dtype="int8")}))
    contents = {
        "a.dta": to_stata_bytes(
            pd.DataFrame({"s": ["é", ""], "IQ": [100, NAN], "other": 1}),
            byteorder="big",
        ),
        "office/b.DTA": int8_file[:-1] + bytes([103]),
        "cut.dta": int8_file[:-1],
        "text.dta": b"not a data file",
        "notes.txt": b"ignored",
    }
    (tmp_path / "office").mkdir()
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    loaded = read_stata_folder(spark, str(tmp_path), "iq int, s string", {"iq": "IQ"})
    assert_rows_equal(
        loaded.observations.drop("path"),
        [(1, 100, "é"), (2, None, ""), (1, 7, None), (2, None, None)],
    )
    assert {row.path.rsplit("/")[-1] for row in loaded.unreadable.collect()} == {
        "cut.dta",
        "text.dta",
    }


def test_write_decile_surfaces_reads_stata_folder_and_rejects_duplicate_bin_edges(
    spark, tmp_path
):
    pdf = pd.DataFrame(
        {
            "a": range(200),
            "b": [n % 7 for n in range(200)],
            "wage": range(200),
            "flat": 1,
        }
    )
    (tmp_path / "office.dta").write_bytes(to_stata_bytes(pdf))
    surface_df = write_decile_surfaces(
        spark, str(tmp_path), ("a", "b"), "wage", ["lda"], f"{tmp_path}/out"
    )
    assert surface_df.stat.corr("x1", "lda") > 0.95
    with pytest.raises(ValueError, match="edges repeat"):
        write_decile_surfaces(
            spark, str(tmp_path), ("a", "b"), "flat", ["lda"], f"{tmp_path}/other"
        )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), "things", 3)) == 3
    with pytest.raises(ValueError, match="Too many things"):
        collect_bounded(spark.range(4), "things", 3)


def make_fake_cluster_session(conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_cluster_does_not_stage_rows_in_default_warehouse(spark):
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    default_path = "file:/home/ann/spark-warehouse/sales.db"
    assert workspace.resolve_warehouse_folder(session, default_path) == "hdfs:///shared"
    assert workspace.resolve_warehouse_folder(spark, default_path) == default_path
    for custom_path in ("file:/mnt/tables", "hdfs:///spark-warehouse"):
        assert workspace.resolve_warehouse_folder(session, custom_path) == custom_path


def test_cluster_requires_configured_shared_folder():
    assert workspace.new_folder_path(
        make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "job"
    ).startswith("hdfs:///shared/job_")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_fake_cluster_session({}))
