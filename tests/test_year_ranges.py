"""Answers from stored yearly summaries stay within their error of the exact ones, for every range of years."""

import numpy as np
import pytest

from chronicle.plans import runs
from chronicle.sources import analysis_frame


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_every_range_is_within_its_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = analysis_frame(spark, data_dir).where("YearStart IS NOT NULL").select("Topic", "YearStart", "LocationID", "DataValue").toPandas()
    rows["Topic"] = rows.Topic.where(rows.Topic.notna(), None)
    by_topic = {None if t != t else t: g for t, g in rows.groupby("Topic", dropna=False)}
    got = runs.year_range_summaries(spark, data_dir).collect()
    years = {t: sorted(g.YearStart.unique()) for t, g in by_topic.items()}
    assert sorted((str(r.Topic), r.FromYear, r.ToYear) for r in got) == sorted((str(t), a, b) for t, own in years.items() for a in own for b in own if a <= b)
    for r in got:
        own = by_topic[r.Topic]
        own = own[own.YearStart.between(r.FromYear, r.ToYear)]
        places, values = own.LocationID.nunique(), np.sort(own.DataValue.dropna().to_numpy())
        assert r.Values == len(values)
        assert abs(r.ApproxLocations - places) <= max(1, 0.05 * places)
        for p, value in ((0.25, r.ApproxP25), (0.5, r.ApproxMedian), (0.75, r.ApproxP75)):
            if not len(values):
                assert value is None
                continue
            low, high = np.searchsorted(values, value, "left") + 1, np.searchsorted(values, value, "right")
            allowed = max(1, 0.02 * len(values))
            assert low <= high and low - allowed <= p * len(values) <= high + allowed
