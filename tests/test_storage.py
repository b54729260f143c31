import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from curbstar.schemas import BIGINT, INT, schema_of
from curbstar.storage import catalog
from curbstar.storage.locations import Location
from curbstar.storage.scratch import materialize, get_scratch_root, temporary_folder
from curbstar.storage.tables import Table, TableSpec
from tests.support import create_dataframe, values

SCHEMA = schema_of(id=BIGINT, year=INT, month=INT)
MONTHLY_TABLE_SPEC = TableSpec("monthly", SCHEMA, partition_by=("year", "month"))


def rows(spark, *ids):
    """Create a DataFrame with one row per ID, using id // 10 as the month."""
    return create_dataframe(
        spark, [(row_id, 2023, row_id // 10) for row_id in ids], SCHEMA
    )


def failing(df):
    return df.withColumn(
        "id", when(col("id") > 20, raise_error("lost")).otherwise(col("id"))
    )


@pytest.fixture
def table(spark, home):
    monthly_table = Table(home, MONTHLY_TABLE_SPEC)
    monthly_table.replace(rows(spark, 11, 21, 31))
    return monthly_table


def test_read_raises_for_missing_table(home):
    with pytest.raises(FileNotFoundError):
        Table(home, MONTHLY_TABLE_SPEC).read()


def test_replace_can_read_from_target_and_drops_stale_partitions(table):
    table.replace(table.read().filter("month = 2"))
    assert values(table.read(), "id") == [21]
    assert (table.current().folder / "year=2023").list_names() == ["month=2"]


def test_draft_is_invisible_until_published(spark, table):
    draft = table.draft(rows(spark, 41))
    assert values(table.read(), "id") == [11, 21, 31]
    draft.publish()
    assert values(table.read(), "id") == [41]


@pytest.mark.parametrize(
    "write", [Table.replace, Table.append, Table.replace_partitions]
)
def test_failed_write_leaves_table_unchanged(spark, table, write):
    with pytest.raises(Exception, match="lost"):
        write(table, failing(table.read()))
    assert values(table.read(), "id") == [11, 21, 31]
    write(table, rows(spark, 41))
    assert 41 in values(table.read(), "id")


@pytest.mark.parametrize(
    "spec",
    [
        MONTHLY_TABLE_SPEC,
        TableSpec("flat", SCHEMA),
        TableSpec("orc", SCHEMA, "orc", ("month",)),
    ],
)
def test_append_is_idempotent_per_change_id(spark, home, spec):
    table = Table(home, spec)
    for change_id, ids in [("a", [11]), ("a", [12]), ("b", [13, 21]), ("c", [])]:
        table.append(rows(spark, *ids), change_id)
    assert values(table.read(), "id") == [11, 13, 21]
    assert table.has_change("c")
    assert not table.has_change("d")


def test_append_rejects_path_traversal_in_change_id(spark, table):
    with pytest.raises(ValueError, match="plain name"):
        table.append(rows(spark, 12), "../elsewhere")


def test_replace_partitions_overwrites_dynamic_or_explicit_partitions(spark, table):
    march_files = (
        table.read_partitions([(2023, 3)]).select("_metadata.file_path").collect()
    )
    table.replace_partitions(rows(spark, 12, 41))
    assert values(table.read(), "id") == [12, 21, 31, 41]
    table.replace_partitions(rows(spark, 42), [(2023, 2), (2023, 9)])
    assert values(table.read(), "id") == [12, 31, 41, 42]
    assert (
        table.read_partitions([(2023, 3)]).select("_metadata.file_path").collect()
        == march_files
    )


@pytest.mark.parametrize("moves_allowed", range(3))
def test_change_recovers_from_failure_at_any_move(
    spark, home, table, monkeypatch, moves_allowed
):
    """Fail each move in turn: the commit marker, the data file added to March, and the marker again."""

    def apply_change(target_table):
        target_table.replace_partitions(
            rows(spark, 12, 32), [(2023, 1), (2023, 2)], "change"
        )

    original_move = Location.move_to
    remaining_moves = iter(range(moves_allowed))

    def move_or_fail(source, target):
        if next(remaining_moves, None) is None:
            raise OSError("stopped")
        original_move(source, target)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(Location, "move_to", move_or_fail)
        apply_change(table)

    reopened_table = Table(home, MONTHLY_TABLE_SPEC)
    files_before_read = set(Path(home.path).rglob("*"))
    assert values(reopened_table.read(), "id") == (
        [12, 31, 32] if moves_allowed else [11, 21, 31]
    )
    assert set(Path(home.path).rglob("*")) == files_before_read
    apply_change(reopened_table)
    assert values(reopened_table.read(), "id") == [12, 31, 32]


@pytest.mark.parametrize("suffix", [".moving", ".parquet", ".done"])
def test_change_recovers_from_failure_during_non_atomic_move(
    spark, table, monkeypatch, suffix
):
    original_move = Location.move_to

    def copy_then_fail(source, target):
        """Simulate an object store move that fails between the copy and the delete."""
        if not target.name.endswith(suffix):
            return original_move(source, target)
        Path(target.path).parent.mkdir(parents=True, exist_ok=True)
        shutil.copy(source.path, target.path)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(Location, "move_to", copy_then_fail)
        table.replace_partitions(rows(spark, 12, 22), [(2023, 1)], "change")
    assert values(table.read(), "id") == [12, 21, 22, 31]
    table.append(rows(spark, 23))
    assert values(table.read(), "id") == [12, 21, 22, 23, 31]


def test_superseded_folders_are_listed_and_writer_discards_only_own_versions(
    spark, home, table
):
    other_writer_folder = table.current().folder
    writer = Table(home, MONTHLY_TABLE_SPEC)
    first_folder, second_folder, _ = (
        writer.replace(rows(spark, row_id)).folder for row_id in (12, 13, 14)
    )
    writer.replace_partitions(rows(spark, 15), change_id="fix")
    writer.discard_own_versions()
    assert not first_folder.exists()
    assert [folder.name for folder in writer.superseded()] == [
        second_folder.name,
        other_writer_folder.name,
        "month=1",
    ]


def test_define_table_registers_current_version_in_catalog(spark, home, table):
    catalog.create_database("following", home)
    catalog.define_table(table, "following")
    assert values(spark.table("following.monthly"), "id") == [11, 21, 31]
    table.replace(rows(spark, 41))
    catalog.define_table(table, "following")
    assert values(spark.sql("SHOW PARTITIONS following.monthly"), "partition") == [
        "year=2023/month=4"
    ]
    assert values(spark.table("following.monthly"), "id") == [41]


@pytest.mark.parametrize("spec", [MONTHLY_TABLE_SPEC, TableSpec("flat", SCHEMA)])
def test_refresh_table_shows_changes_without_dropping_catalog_entry(spark, home, spec):
    table = Table(home, spec)
    qualified_name = f"refreshed.{spec.name}"
    table.replace(rows(spark, 11, 21))
    catalog.create_database("refreshed", home)
    catalog.refresh_table(table, "refreshed")
    spark.sql(f"COMMENT ON TABLE {qualified_name} IS 'kept'")
    assert values(spark.table(qualified_name), "id") == [11, 21]

    if spec.partition_by:
        table.replace_partitions(rows(spark, 12, 31), [(2023, 2)])
    else:
        table.replace(rows(spark, 11, 12, 31))
    catalog.refresh_table(table, "refreshed")
    assert values(spark.table(qualified_name), "id") == [11, 12, 31]
    assert spark.catalog.getTable(qualified_name).description == "kept"

    table.replace(rows(spark, 41))
    catalog.refresh_table(table, "refreshed")
    assert values(spark.table(qualified_name), "id") == [41]


@pytest.mark.parametrize("register", [catalog.define_table, catalog.refresh_table])
def test_managed_table_is_never_dropped(spark, home, table, register):
    database = f"guarded_{register.__name__}"
    catalog.create_database(database, home / "managed")
    spark.range(3).write.saveAsTable(f"{database}.monthly")
    with pytest.raises(ValueError, match="not an external table"):
        register(table, database)
    assert spark.table(f"{database}.monthly").count() == 3


def test_scratch_dir_is_created_in_checkpoint_dir_and_cleaned_up(spark):
    with temporary_folder(spark) as scratch_dir:
        assert materialize(spark.range(3), scratch_dir).count() == 3
        assert Path(scratch_dir.path).parent == Path(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scratch_dir.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_root_falls_back_to_warehouse_dir_in_local_mode():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "file:/warehouse"}
    )
    assert get_scratch_root(session).path == "file:/warehouse/curbstar-scratch"
