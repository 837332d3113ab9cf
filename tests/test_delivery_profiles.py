import random

from loanlens.plans.delivery_profiles import delivery_quantiles, store_profile, stored_profiles


def test_quantiles_over_all_deliveries_so_far(spark, tmp_path):
    draw, root = random.Random(6), str(tmp_path / "profiles")
    deliveries = {1: [None, None], 2: [draw.gauss(0, 9) for _ in range(30_000)], 4: [None, *(draw.randrange(5) for _ in range(20_000))]}
    for number, values in deliveries.items():
        store_profile(spark, root, number, spark.createDataFrame([(float(v) if v is not None else None,) for v in values], "X double"), ["X"])
    found, seen = delivery_quantiles(stored_profiles(spark, root)).collect(), []
    assert len(found) == 15
    for number, values in deliveries.items():
        seen += values
        known = [v for v in seen if v is not None]
        for r in (r for r in found if r["DELIVERY"] == number):
            assert (r["ROWS"], r["NULLS"]) == (len(seen), len(seen) - len(known))
            if known:
                reach, wanted = 0.01 * len(known) + 1, r["QUANTILE"] * len(known)
                assert r["VALUE"] in known
                assert sum(v < r["VALUE"] for v in known) - reach <= wanted <= sum(v <= r["VALUE"] for v in known) + reach
            else:
                assert r["VALUE"] is None
