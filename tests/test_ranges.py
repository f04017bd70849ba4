import pytest
from pyspark.sql import functions as F

from creditloom.sources.constants import create_literal_df
from creditloom.sources.ranges import RangePartitionedTable
from tests.compare import assert_same_rows, to_rows

pytestmark = pytest.mark.usefixtures("small_ranges")

TABLE = RangePartitionedTable("t", "id")


def add(store, keys) -> set[str]:
    """Append the keys and return the table's folders."""
    df = create_literal_df(store.spark, zip(keys), "id bigint")
    store.commit(replace={TABLE.name: TABLE.touched_by(store, df).extended_by(df)})
    return set(store.files(TABLE.name).folders)


def test_ranges_split_as_keys_are_added_and_never_overlap(store):
    keys = [-(2**63), 2**63 - 1, *range(0, 10**15, 10**13), *range(-150, 0)]
    store.publish(
        TABLE.name, create_literal_df(store.spark, zip(keys[::3]), "id bigint")
    )
    add(store, keys[1::3])
    add(store, keys[2::3])
    lower_bound_col = F.regexp_extract(
        F.input_file_name(), "from_key=(-?[0-9]+)", 1
    ).cast("bigint")
    range_assignments = to_rows(store.read(TABLE.name).select("id", lower_bound_col))
    lower_bounds = {bound for _, bound in range_assignments}
    assert len(lower_bounds) > 2
    assert_same_rows(
        range_assignments,
        [(key, max(bound for bound in lower_bounds if bound <= key)) for key in keys],
    )


def test_append_compacts_only_ranges_over_folder_limit(store, monkeypatch):
    monkeypatch.setattr("creditloom.sources.ranges.MAX_FOLDERS_PER_RANGE", 2)
    after_load = add(store, range(300))
    after_append = add(store, [7])
    after_compaction = add(store, [7])
    assert len(after_load) > 2 and after_load < after_append
    assert (
        len(after_compaction) == len(after_load)
        and len(after_compaction - after_load) == 1
    )
    assert store.read(TABLE.name).count() == 302
    (replaced_folder,), (appended_folder,) = (
        after_load - after_compaction,
        after_append - after_load,
    )
    assert set(store.unused_folders()) == {
        f"{store.root}/{replaced_folder}",
        f"{store.root}/{appended_folder.rpartition('/')[0]}",
    }


def test_overlay_compacts_range_over_file_limit(store, monkeypatch):
    monkeypatch.setattr("creditloom.sources.ranges.MAX_FILES_PER_RANGE", 2)
    folder_count = len(add(store, range(300)))
    extra_file_counts = []
    updates_df = create_literal_df(store.spark, [(7,)], "id bigint")
    for _ in range(2):
        store.commit(
            replace={
                TABLE.name: TABLE.touched_by(store, updates_df).overlaid_by(
                    updates_df, "id"
                )
            }
        )
        extra_file_counts.append(
            len(store.read(TABLE.name).inputFiles()) - folder_count
        )
    assert extra_file_counts == [1, 0]
    assert_same_rows(store.read(TABLE.name), list(zip(range(300))))
