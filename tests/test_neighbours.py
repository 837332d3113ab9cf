"""Nearest neighbours against comparing all rows."""

import math
import random

import pytest

from loanlens import jobs
from loanlens.operators.neighbours import nearest_rows
from tests.conftest import duck


@pytest.mark.parametrize("n, k, cell_rows", [(600, 5, 20), (600, 5, 1000), (3, 5, 1), (0, 5, 20)])
def test_nearest_rows_equal_comparing_all(spark, n, k, cell_rows):
    draw = random.Random(n + cell_rows)
    # Made-up points: a third of them are copies of one, and one column has few values.
    points = [(0.5, 0.5, 1.0) if i % 3 == 0 else (draw.random(), draw.gauss(0, 1), float(draw.randrange(3))) for i in range(n + 60)]
    rows, asked = list(enumerate(points[:n])), [(1000 + i, p) for i, p in enumerate(points[n:])]
    schema = "id long, vec array<double>"
    found = nearest_rows(spark.createDataFrame(asked, schema), spark.createDataFrame(rows, schema), k, cell_rows, block_rows=40).collect()
    expected = {(q, place): (i, d) for q, x in asked for place, (d, i) in
                enumerate(sorted((math.dist(x, y), i) for i, y in rows)[:k], 1)}
    got = {(r["query"], r["place"]): (r["id"], r["distance"]) for r in found}
    assert len(found) == len(got) and got.keys() == expected.keys()
    assert all(math.isclose(got[key][1], expected[key][1], abs_tol=1e-12) for key in got)
    assert all(got[key][0] == i for key, (i, _) in expected.items())


def test_comparable_applicants_have_the_distance_of_their_columns(spark, odd):
    found = {(r["SK_ID_CURR"], r["RANK"]): r for r in jobs.comparable_applicants(spark, odd).collect()}
    values = {}
    for r in jobs.min_max_scale(spark, odd).collect():
        values.setdefault(r["SK_ID_CURR"], {})[r["FEATURE"]] = r["VALUE"]
    labels = dict(duck(odd, "SELECT SK_ID_CURR, TARGET FROM application_train")[1])
    tests = [r[0] for r in duck(odd, "SELECT SK_ID_CURR FROM application_test")[1]]
    train = {i: [v for _, v in sorted(values[i].items())] for i in labels}
    assert len(found) == 10 * len(tests)
    for i in tests:
        nearest = sorted(math.dist([v for _, v in sorted(values[i].items())], x) for x in train.values())[:10]
        rows = [found[i, rank] for rank in range(1, 11)]
        assert [r["DISTANCE"] for r in rows] == pytest.approx(nearest) and len({r["COMPARABLE_ID"] for r in rows}) == 10
        assert all(r["COMPARABLE_TARGET"] == labels[r["COMPARABLE_ID"]] for r in rows)
