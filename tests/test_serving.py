"""Tests for reading gold views from sessions outside the publishing job."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError

from rosterlake.model import ENTITY_SCHEMA, PAGE_SCHEMA
from rosterlake.plans.publishing import open_gold, publish_gold
from rosterlake.queries.workspace import create_lakehouse_in_place
from rosterlake.session import create_isolated_session
from rosterlake.sources.lakehouse import Lakehouse
from tests.support import (
    to_multiset,
    day,
    make_df,
    local_path,
    make_snapshot_rows,
    write_tables,
)


def test_reader_sees_commits_and_reset_on_tables_registered_in_place(
    spark, tmp_path, root
):
    data_dir = write_tables(
        tmp_path,
        silver_entity=[(1, "Ada")],
        bronze_pages=make_snapshot_rows(1, day(1), []),
    )
    publish_gold(
        create_lakehouse_in_place(create_isolated_session(spark), data_dir, root)
    )
    reader_session = create_isolated_session(spark)
    open_gold(reader_session, root)

    def read_summary() -> tuple:
        return reader_session.sql(
            "SELECT total_entities, last_update FROM dashboard_summary"
        ).first()

    assert read_summary() == (1, day(1))
    lake = Lakehouse.open(spark, root)
    lake.bronze.append(make_df(spark, PAGE_SCHEMA, make_snapshot_rows(2, day(2), [])))
    changes = {"entity": make_df(spark, ENTITY_SCHEMA, [(2, "Zed")])}
    appended_version = lake.silver.commit(lake.silver.current(), append=changes)
    assert read_summary() == (2, day(2))

    lake.silver.prepare(
        lake.silver.commit(appended_version, replace=changes), append=changes
    )
    for superseded_file in local_path(appended_version.paths("entity")[-1]).glob(
        "*.parquet"
    ):
        superseded_file.write_text(
            "deliberately corrupted, to show that it is not scanned"
        )
    assert to_multiset(
        reader_session.sql("SELECT entities FROM entities_by_tier")
    ) == to_multiset([("Zed",)])

    Lakehouse.initialise(spark, root, reset=True)
    assert read_summary() == (0, None)

    (tmp_path / "other").mkdir()
    create_lakehouse_in_place(spark, write_tables(tmp_path / "other"), root)
    with pytest.raises(Py4JJavaError, match="publish and open"):
        read_summary()


def test_opening_unpublished_views_raises(spark, lake, root):
    with pytest.raises(FileNotFoundError, match="No views"):
        open_gold(spark, root)
