"""The infection forecast against what the run went on to do."""

from __future__ import annotations

import pytest

from gridtrace.jobs import outbreak
from gridtrace.plans import forecast


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_the_forecast_ranks_and_sizes_what_follows(spark, data_root, folder):
    risks = {r.id: r.risk for r in outbreak.infection_forecast(spark, f"{data_root}/{folder}").collect()}
    assert risks and all(0 <= risk <= 1 for risk in risks.values())
    later = {r.id for r in outbreak.transmission_chains(spark, f"{data_root}/{folder}").filter("step BETWEEN 12 AND 15").collect()} & set(risks)
    if len(later) < 20:
        assert folder == "sf0.01"
        return
    # The chance that a case had the higher risk than another entity, ties counting half, by average ranks.
    ordered, ranks, at = sorted(risks.values()), {}, 0
    while at < len(ordered):
        end = at
        while end < len(ordered) and ordered[end] == ordered[at]:
            end += 1
        ranks[ordered[at]], at = (at + 1 + end) / 2, end
    healthy = len(risks) - len(later)
    chance = (sum(ranks[risks[i]] for i in later) - len(later) * (len(later) + 1) / 2) / (len(later) * healthy)
    assert chance >= 0.75
    assert len(later) / 2 <= sum(risks.values()) <= 2 * len(later)


def test_it_learns_only_from_steps_that_are_over(spark):
    for step, learn_from in ((3, None), (11, [8]), (11, [])):
        with pytest.raises(ValueError):
            forecast.infection_forecast(spark, "/nowhere", None, "2026-05-04", step, 4, learn_from=learn_from)
