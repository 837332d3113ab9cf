"""Cleaning the history tables: equal to the SQL, complete, and without effect the second time."""

import pytest

from loanlens.plans.quarantine import HISTORY_QUARANTINE_SQL, history_quarantine, likely_repeated, split_rows
from loanlens.sources.tables import HISTORY_TABLES, Tables
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rows_set_aside_match_sql_and_add_up(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    t = Tables(spark, data_dir)
    assert_matches_sql(history_quarantine(t, str(tmp_path)), data_dir, HISTORY_QUARANTINE_SQL)
    for name in HISTORY_TABLES:
        clean, aside = (spark.read.parquet(f"{tmp_path}/{part}/{name}.parquet") for part in ("clean", "quarantine"))
        assert clean.columns == t.get(name).columns and clean.count() + aside.count() == t.get(name).count()


def test_copies_orphans_and_second_cleaning(spark, tmp_path):
    rows = spark.createDataFrame([(3, 1, None), (1, 1, None), (2, 1, "a"), (4, 9, "a"), (5, 9, "a"), (6, None, "a")],
                                 "_seq long, SK_ID_CURR long, NOTE string")
    parents = spark.createDataFrame([(1,), (2,)], "SK_ID_CURR long")
    clean, aside = split_rows(rows, parents, "SK_ID_CURR", str(tmp_path / "first"), "loans")
    assert sorted(r["_seq"] for r in clean.collect()) == [1, 2]
    assert {(r["_seq"], r["REASON"]) for r in aside.collect()} == {(3, "repeated"), (4, "orphan"), (5, "orphan"), (6, "orphan")}
    assert split_rows(clean, parents, "SK_ID_CURR", str(tmp_path / "second"), "loans")[1].count() == 0


def test_only_likely_copies_are_compared_whole(spark):
    rows = spark.createDataFrame([(1, "a", None), (2, "a", None), (3, "a", 0.5), (4, None, 0.5), (5, "b", 0.0), (6, "b", -0.0)],
                                 "id long, NOTE string, X double")
    assert sorted(r["id"] for r in likely_repeated(rows, ["NOTE", "X"]).collect()) == [1, 2, 5, 6]
