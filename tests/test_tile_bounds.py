"""Ends of tiles found by counting, against positions in a sorted list."""

import random

import pytest

from riskfold.operators.ranking import tile_bounds, tile_by_bounds, value_cells


@pytest.mark.parametrize("rows", [0, 1, 3, 7, 2003])
def test_bounds_found_by_counting_cut_like_ntile(spark, rows):
    draw = random.Random(rows)
    # Most values tie at 0; ids reach both ends of 64 bits and values are negative, small and very large.
    ids = draw.sample([-(2**63), 2**63 - 1, *range(-5, 2 * rows), *range(2**60, 2**60 + rows)], rows)
    values = [draw.choice([0, 0, 0, -3, draw.randrange(50), draw.randrange(10**15)]) for _ in ids]
    # Two slices are counted apart and their counts merged.
    df = spark.createDataFrame([("m", v, i, n % 2) for n, (v, i) in enumerate(zip(values, ids))], "measure string, value long, id long, slice int")
    cells = value_cells(df.where("slice = 0")).union(value_cells(df.where("slice = 1")))
    bounds = tile_bounds(df, cells, 5).collect()
    found = {r.id: r.tile for r in df.select("id", tile_by_bounds(bounds, "value", "id").alias("tile")).collect()}
    ranked = sorted(zip(values, ids), key=lambda r: (-r[0], r[1]))
    small, larger = divmod(rows, 5)
    sizes = [small + (t < larger) for t in range(5)]
    tiles = [t + 1 for t, size in enumerate(sizes) for _ in range(size)]
    assert found == {i: t for (_, i), t in zip(ranked, tiles)}
