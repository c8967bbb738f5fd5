import itertools
from collections import Counter

from branchlytics.operators.baskets import basket_pairs


def brute_force(baskets, min_count):
    n = len(baskets)
    item_n = Counter(i for b in baskets.values() for i in b)
    pair_n = Counter(p for b in baskets.values() for p in itertools.combinations(sorted(b), 2))
    return {p: (c, c / n, c / item_n[p[0]], c / item_n[p[1]], c * n / (item_n[p[0]] * item_n[p[1]]))
            for p, c in pair_n.items() if c >= min_count}


def test_salted_pairs_match_brute_force(spark):
    # one huge basket, many small ones, a repeated line and a null item
    baskets = {("big", 0): set(range(60))}
    for v in range(40):
        baskets[("m", v)] = {v % 7, (v * 3) % 11, 50 + v % 5, 59}
    rows = [(k[0], k[1], i) for k, items in baskets.items() for i in items]
    rows += [("m", 1, 59), ("m", 2, None)]
    df = spark.createDataFrame(rows, "member string, day int, item int")
    want = brute_force(baskets, 3)
    for chunk in (1000, 7):
        got = {(r.item_a, r.item_b): (r.pair_count, r.support, r.confidence_a_to_b,
                                      r.confidence_b_to_a, r.lift)
               for r in basket_pairs(df, ["member", "day"], "item", 3, chunk).collect()}
        assert got.keys() == want.keys()
        for k, v in want.items():
            assert got[k][0] == v[0]
            assert all(abs(a - b) < 1e-12 for a, b in zip(got[k][1:], v[1:]))
