"""Whitening and near copies of embeddings against plain numpy."""

import numpy as np
import pytest

from litscope.llm.bidiagonal import leading_vectors
from litscope.llm.vector_copies import link_copies
from litscope.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int, n long, component int"
NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: groups of near copies and of exact ones, lone vectors, and unusable rows."""
    rng = np.random.default_rng(4)
    vectors = [*rng.normal(size=(400, 12)) * np.linspace(1, 3, 12)]
    for centre in vectors[:5]:
        vectors += [centre + rng.normal(size=12) * 0.25 for _ in range(60)]
    vectors += vectors[:20] + [2 * v for v in vectors[20:30]]
    made = [(i, np.float32(v).tolist(), int(i % 3)) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 12, [1.0] * 11 + [None], [1.0] * 11 + [NAN], [1.0] * 11 + [INF], [1.0] * 5, [1.0] * 5]
    made += [(10_000 + i, v, 1) for i, v in enumerate(odd)] + [(20_000, made[0][1], None), (None, made[0][1], 0), made[7], (7, made[8][1], 2)]
    return [(*row, 1, 2) for row in made]


def usable(vector, width=12):
    return bool(vector) and len(vector) == width and all(c is not None and np.isfinite(c) for c in vector)


@pytest.mark.parametrize("matrix", [
    np.random.default_rng(1).normal(size=(30, 30)), np.eye(6), np.zeros((4, 4)), np.ones((5, 5)), np.diag([3.0, 3, 3, 1, 0, 0]), np.array([[2.0]]),
    np.diag(1 + 1e-9 * np.arange(12)) + np.diag(np.full(11, 1e-10), 1), np.triu(np.random.default_rng(2).normal(size=(20, 20))) * 10.0 ** -np.arange(20)])
def test_singular_vectors(matrix):
    values, vectors = leading_vectors(matrix, len(matrix))
    expected = np.linalg.svd(matrix, compute_uv=False) ** 2
    assert len(values) == np.linalg.matrix_rank(matrix) or len(values) >= (expected > 1e-24 * expected[0]).sum()
    assert np.allclose(values, expected[:len(values)], rtol=1e-9, atol=1e-15 * expected[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-10)
    assert np.allclose(matrix.T @ matrix @ vectors, vectors * values, atol=1e-12 * max(expected[0], 1))


def test_whitening_equals_eigenvectors(spark, rows):
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(40), components=3).collect()
    known = [(r[0], np.floor(256 * np.array(r[1], float)).astype(int)) for r in rows if usable(r[1])]
    x = np.unique([v for _, v in known], axis=0)
    n, centre = len(x), x.sum(0) / len(x)
    values, vectors = np.linalg.eigh((x - centre).T @ (x - centre) / n)
    assert len(got) == 3 * len(known)
    key = lambda pair: (pair[0] is None, pair[0] or 0, pair[1])
    for component in (1, 2, 3):
        part = [r for r in got if r["component"] == component]
        assert sorted(((r["vec_id"], int(r["deviation"])) for r in part), key=key) == sorted(((i, int(((n * v - x.sum(0)) ** 2).sum())) for i, v in known), key=key)
        expected = {int(((n * v - x.sum(0)) ** 2).sum()): (v - centre) @ vectors[:, -component] / np.sqrt(values[-component]) for _, v in known}
        pairs = np.array([(r["whitened"], expected[int(r["deviation"])]) for r in part])
        assert min(np.abs(pairs[:, 0] - pairs[:, 1]).max(), np.abs(pairs.sum(1)).max()) < 1e-9
        assert part[0]["explained"] == pytest.approx(values[-component] / values.sum(), rel=1e-10)
        assert part[0]["n"] == n and part[0]["identity_error"] < 1e-10


def test_whitening_without_variance(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(i, [1.0, 2.0], 1, 1, 1) for i in range(3)], SCHEMA)).count() == 0


def test_deviation_beyond_64_bits(spark):
    """Made-up vectors so long that the sum of squares needs more than 64 bits."""
    far = [(0, [3e7, 0.0], 1, 1, 1), (1, [-3e7, 1.0], 1, 1, 1)]
    got = whiten(spark.createDataFrame(far, SCHEMA), components=1).collect()
    assert {int(r["deviation"]) for r in got} == {(2 * 256 * 30_000_000) ** 2 + 256 ** 2}


def test_links_equal_all_pairs(spark, rows):
    got = link_copies(spark.createDataFrame(rows, SCHEMA).repartition(7), similarity=0.98).collect()
    n = len(rows)
    linked = np.eye(n, dtype=bool)
    for label in range(3):
        own = [i for i, r in enumerate(rows) if r[2] == label and usable(r[1]) and any(r[1])]
        x = np.array([rows[i][1] for i in own], float)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        linked[np.ix_(own, own)] = x @ x.T >= 0.98
    short = [i for i, r in enumerate(rows) if r[1] == [1.0] * 5]
    linked[np.ix_(short, short)] = True
    np.fill_diagonal(linked, True)
    reach = linked
    while (wider := (reach.astype(np.float32) @ reach) > 0).sum() != reach.sum():
        reach = wider
    expected = []
    for i, row in enumerate(rows):
        component = min((rows[k][0] for k in np.flatnonzero(reach[i]) if rows[k][0] is not None), default=None)
        expected.append((row[0], int(linked[i].sum()) - 1, component, component == row[0]))
    key = lambda row: tuple(-1 if v is None else v for v in row)
    assert sorted(map(tuple, got), key=key) == sorted(expected, key=key)
    assert max(r["n_links"] for r in got) > 10


def test_links_of_an_empty_table(spark):
    assert link_copies(spark.createDataFrame([], SCHEMA)).count() == 0
    assert link_copies(spark.createDataFrame([(1, None, 1, 1, 1), (2, [1.0], None, 1, 1)], SCHEMA)).count() == 2


def test_links_across_blocks(spark, rows, monkeypatch):
    """Lists that are split over several tasks give the same links."""
    from litscope.llm import vector_copies

    table = spark.createDataFrame(rows, SCHEMA)
    whole = sorted(map(str, link_copies(table).collect()))
    monkeypatch.setattr(vector_copies, "BLOCK", 50)
    assert sorted(map(str, link_copies(table).collect())) == whole
