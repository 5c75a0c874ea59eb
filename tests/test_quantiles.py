"""Compare exact quantiles with NumPy, using small bin counts to force multiple refinement passes."""

import numpy as np
import pytest

from shoptrail.operators import quantiles
from shoptrail.sources.tables import create_local_table

PROBABILITIES = [0, 0.01, 0.25, 0.5, 0.75, 0.999, 1]
COLUMNS = {"name": "string", "value": "double"}


@pytest.mark.parametrize("bins", [16, quantiles.BINS])
def test_quantiles_match_numpy(spark, bins):
    rng = np.random.default_rng(0)
    groups = {
        "one": [3.0],
        "two": [1.0, 2.0],
        "constant": [0.1] * 50,
        "signed": [*rng.normal(size=500), 0.0, -0.0],
        "a third equal": [*rng.normal(size=600), *[0.25] * 300],
        "outliers": [*rng.lognormal(size=999), 1e30, -1e30],
        "adjacent doubles": 1 + np.arange(100) * np.finfo(float).eps,
        "few distinct": rng.integers(0, 4, 400).astype(float),
    }
    rows = [
        (name, value) for name, group in groups.items() for value in [*group, None]
    ] + [("nothing", None)]
    df = create_local_table(spark, rows, COLUMNS)
    actual = quantiles.exact_quantiles(
        df, quantiles.summarise_groups(df), PROBABILITIES, bins
    )
    assert actual.keys() == set(zip(groups))
    for name, group in groups.items():
        np.testing.assert_allclose(
            actual[(name,)], np.quantile(group, PROBABILITIES), rtol=4e-16, err_msg=name
        )


def test_too_many_groups_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_GROUPS", 2)
    with pytest.raises(ValueError, match="at most 2 groups"):
        quantiles.summarise_groups(
            create_local_table(spark, [(name, 1.0) for name in "abc"], COLUMNS)
        )


@pytest.mark.parametrize("bins", [2, quantiles.BINS])
def test_column_medians_match_numpy(spark, bins):
    data = np.random.default_rng(0).lognormal(0, 5, size=(9_000, 5))
    data[:3_000, 1], data[1:, 2], data[:, 3], data[:1, 4] = (
        1.0,
        np.nan,
        np.arange(9_000) % 2,
        np.nan,
    )
    schema = dict.fromkeys("abcdef", "double")
    stats = quantiles.ColumnStatistics(
        create_local_table(spark, [(*row, None) for row in data], schema), list(schema)
    )
    expected = dict(zip(schema, np.nanmedian(data, axis=0)))
    assert stats.medians(list(schema), bins) == pytest.approx(expected, rel=1e-15)
