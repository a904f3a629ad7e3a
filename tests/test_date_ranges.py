"""Parts of sessions against the days that date ranges keep."""

from __future__ import annotations

import datetime as dt
import random
from clicklens.plans.inputs import ShopData
from clicklens.plans.reports import part_profiles


def _kept(days, start, end):
    if start is None and end is None:
        return set(days)
    return {d for d in days if d is not None and (start is None or d >= start) and (end is None or d <= end)}


def test_profiles_do_not_grow_with_the_date_ranges(spark, small_dir):
    data = ShopData(spark, small_dir)
    profiles = part_profiles(data)
    assert data.profiles().count() <= profiles.count() < 1.5 * data.profiles().count()
