"""Identity clusters and stay episodes against brute-force versions on made-up rows."""

import random
from datetime import date, datetime, timedelta

from lotstats.operators.episodes import stay_episodes
from lotstats.operators.identity import connected_components, divide_large_keys, possible_repeats, repeat_tows, shared_keys, vehicle_clusters


def _brute_components(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    keys = {}
    for pn, vin, plate, state in rows:
        find(pn)
        for k in ((("v", vin),) if vin else ()) + ((("p", plate, state),) if plate else ()):
            if k in keys:
                a, b = find(pn), find(keys[k])
                parent[max(a, b)] = min(a, b)
            else:
                keys[k] = pn
    groups = {}
    for pn in parent:
        groups.setdefault(find(pn), set()).add(pn)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_clusters_match_union_find(spark):
    rng = random.Random(11)
    # Made-up identification rows: a long chain through alternating VINs and plates, a
    # hub VIN shared by many, random links, and loners.
    rows = []
    for i in range(40):
        rows.append((f"C{i:03d}", f"VIN{i // 2}", f"PL{(i + 1) // 2}", "MD"))
    for i in range(30):
        rows.append((f"H{i:03d}", "HUBVIN", None, "XX"))
    for i in range(200):
        rows.append((f"R{i:03d}", f"RV{rng.randint(0, 120)}" if rng.random() < 0.6 else None,
                     f"RP{rng.randint(0, 120)}" if rng.random() < 0.5 else None, rng.choice(["MD", "VA"])))
    rows += [("C005", None, None, "XX"), ("L1", None, None, "XX")]
    df = spark.createDataFrame(rows, "property_number string, vin string, plate string, plate_state string")
    got = {r.property_number: (r.cluster_id, r.cluster_size) for r in vehicle_clusters(df).collect()}
    assert got == _brute_components(rows)


def test_only_shared_keys_are_searched(spark):
    """Made-up vehicles: one VIN on two rows; a plate of two states and a VIN that reads like a plate link nothing."""
    rows = [("A", "V1", "P1", "MD"), ("B", "V1", "P2", "MD"), ("C", "V2", "P1", "VA"), ("D", "P2", None, "MD"), ("E", None, None, "MD")]
    frame = spark.createDataFrame(rows, "property_number string, vin string, plate string, plate_state string")
    assert sorted((r.node, r.key.a) for r in shared_keys(frame).collect()) == [("A", "V1"), ("B", "V1")]


def test_a_key_of_a_third_of_all_rows_is_divided(spark):
    """Made-up links: 400 of 1,200 nodes share one key; the others hang on to them in chains."""
    rows = [(i, -1) for i in range(0, 1200, 3)] + [(i, i // 3) for i in range(1200)]
    members = spark.createDataFrame(rows, "node long, key long")
    divided = divide_large_keys(members, 20)
    assert divided.groupBy("key").count().agg({"count": "max"}).first()[0] < 50
    assert {tuple(r) for r in connected_components(members, 20).collect()} == {(i, 0) for i in range(1200)}


def _brute_episodes(stays):
    out = []
    by_key = {}
    for pn, a, r in stays:
        by_key.setdefault(pn, []).append((a, r))
    for pn, items in by_key.items():
        items.sort()
        cur = None
        for a, r in items:
            if cur and a <= cur[1] + timedelta(days=1):
                cur = [cur[0], max(cur[1], r), cur[2] + 1]
            else:
                if cur:
                    out.append((pn, *cur))
                cur = [a, r, 1]
        out.append((pn, *cur))
    return sorted(out)


def test_episodes_match_sweep(spark):
    rng = random.Random(5)
    base = date(2024, 1, 1)
    stays = []
    for i in range(600):
        pn = f"P{rng.randint(0, 15)}"
        a = base + timedelta(days=rng.randint(0, 500))
        stays.append((pn, a, a + timedelta(days=rng.randint(0, 40))))
    stays += [("P1", base, base), ("P1", base, base)]
    df = spark.createDataFrame(
        [(pn, a, r, None, None, None, None, False) for pn, a, r in stays],
        "property_number string, arrival_date date, release_date date, change_date date, pickup_code string, "
        "original_pickup_code string, property_type string, release_open boolean")
    got = sorted(tuple(r) for r in stay_episodes(df).collect())
    assert got == _brute_episodes(stays)


def test_repeat_tows_count_vehicles_behind_a_shared_vin(spark):
    """Made-up tows: A and B are one vehicle by their VIN; C was towed twice under one number, D once."""
    seen = spark.createDataFrame([("A", "V1"), ("B", "V1"), ("C", "V2"), ("D", "V3")], "property_number string, vin string").selectExpr(
        "*", "cast(null as string) plate", "'MD' plate_state")
    tows = [(1, "A", 1), (2, "B", 2), (3, "C", 3), (4, "C", 4), (5, "D", 5)]
    receiving = spark.createDataFrame([(i, number, datetime(2024, 1, day)) for i, number, day in tows],
                                      "receipt_id long, property_number string, receiving_date_time timestamp_ntz")
    assert sorted((r.vehicle_id, r.tows) for r in repeat_tows(receiving, vehicle_clusters(seen)).collect()) == [("A", 2), ("C", 2)]


def test_only_vehicles_that_may_repeat_are_counted(spark):
    """Made-up arrivals: A is in a cluster and B came twice; C came once, and so did the number that is null."""
    clusters = spark.createDataFrame([("A", "0"), ("Z", "0")], "property_number string, cluster_id string")
    arrivals = spark.createDataFrame([(1, "A"), (2, "B"), (3, "B"), (4, "C"), (5, None)], "receipt_id long, property_number string")
    assert sorted((r.receipt_id, r.vehicle_id) for r in possible_repeats(arrivals, clusters).collect()) == [(1, "0"), (2, "B"), (3, "B")]
