"""Vector operators against plain numpy on small made-up rows."""

import numpy as np

from invsync.llm import embedding_dedup, neighbours

SCHEMA = "vec_id long, embedding array<double>, label int"
ODD = [(9000, None, 1), (9001, [0.0] * 8, 1), (9002, [1.0] * 7 + [float("nan")], 1), (9003, [1.0] * 7 + [None], 1), (9004, [], 1)]


def rows_of(count, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(count // 5, 8))
    vectors = centres[np.arange(count) % len(centres)] + rng.normal(0, 0.08, (count, 8))
    vectors[: count // 4] = vectors[0]
    return [(n, vector.tolist(), None if n % 11 == 0 else int(n % 2)) for n, vector in enumerate(vectors)]


def test_rounding_bound_holds():
    rng = np.random.default_rng(0)
    units = rng.normal(size=(300, 16))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    assert (embedding_dedup.upper_bounds(units, units) >= units @ units.T).all()


def test_near_duplicate_vectors_equal_brute_force(spark):
    rows = rows_of(1500)
    table = spark.createDataFrame(rows + rows[:5] + ODD, SCHEMA)
    vectors = np.array([row[1] for row in rows])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([-1 if row[2] is None else row[2] for row in rows])
    linked = (units @ units.T >= 0.98) & (labels[:, None] == labels) & (labels >= 0)[:, None]
    np.fill_diagonal(linked, False)
    roots = np.arange(len(rows))
    while True:
        least = np.minimum(roots, np.where(linked, roots, len(rows)).min(axis=1))
        if (least == roots).all():
            break
        roots = least
    found = {row.id: row for row in embedding_dedup.near_duplicate_vectors(table).collect()}
    assert len(found) == len(rows) + len(ODD)
    assert [found[n].n_links for n in range(len(rows))] == linked.sum(axis=1).tolist()
    assert [found[n].component for n in range(len(rows))] == roots.tolist()
    assert all(found[row[0]].n_links == 0 and found[row[0]].kept for row in ODD)


def test_nearest_neighbours(spark):
    rows = rows_of(3000, seed=2)
    table = spark.createDataFrame(rows + ODD, SCHEMA)
    found = neighbours.nearest_neighbours(table, table.filter("vec_id % 20 = 0"), k=10).collect()
    vectors = np.array([row[1] for row in rows])
    got = {}
    for row in found:
        assert abs(row.score - vectors[row.query_id] @ vectors[row.vec_id]) < 1e-9
        got.setdefault(row.query_id, {})[row["rank"]] = row.vec_id
    hits = 0
    for query in range(0, 3000, 20):
        scores = np.round(vectors @ vectors[query], 12)
        best = [n for n in np.lexsort((np.arange(3000), -scores)) if n != query][:10]
        assert sorted(got[query]) == list(range(1, 11))
        hits += len(set(best) & set(got[query].values()))
    assert hits / 1500 >= 0.9


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 1), (20, [1.0, 0.0], 1), (3, [0.0, 1.0], 1)], SCHEMA)
    found = neighbours.nearest_neighbours(few, few.filter("vec_id = 0")).orderBy("rank").collect()
    assert [(row.vec_id, row.score) for row in found] == [(20, 1.0), (3, 0.0)]
    assert neighbours.nearest_neighbours(few.limit(0), few.limit(0)).count() == 0
    assert embedding_dedup.near_duplicate_vectors(few.limit(0)).count() == 0
