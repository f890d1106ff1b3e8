"""Business rules of the fact-table preparation, gathered in one frozen object.

Every operator takes a ``Rules`` (defaulting to ``DEFAULT_RULES``) instead of
hard-coding product trees, windows or stamps, so a brand team can rerun the job
for another brand or period by changing values, not code.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from datetime import date
from types import MappingProxyType
from typing import Mapping


def _frozen(mapping: dict) -> Mapping:
    return MappingProxyType(dict(mapping))


#: What the rows of a feed are recorded by: a prescriber, a media market, or a sub-national geo.
FEED_LEVELS = ("prescriber", "market", "geo")


@dataclass(frozen=True)
class Feed:
    """A further activity feed, declared instead of coded.

    ``source`` is the logical name of a raw table, or the path of another one.
    Its rows count as ``touchpoint``; without one, each row keeps its own. With a
    ``unit``, only rows of exactly that unit are taken, else all but money rows.
    """

    name: str
    source: str
    level: str
    touchpoint: str | None = None
    unit: str | None = None

    def __post_init__(self):
        if self.level not in FEED_LEVELS:
            raise ValueError(f"feed {self.name!r} has level {self.level!r}; expected one of {FEED_LEVELS}")


def read_feeds(path: str) -> tuple[Feed, ...]:
    """Feeds declared in a JSON file, as a list of objects with the fields of ``Feed``."""
    with open(path, encoding="utf-8") as file:
        return tuple(Feed(**declared) for declared in json.load(file))


@dataclass(frozen=True)
class Rules:
    # Activity feeds besides the built-in ones.
    added_feeds: tuple[Feed, ...] = ()

    # Unit that marks money rows in a market-level feed.
    spend_unit: str = "spend"
    # Units whose values are split evenly over the potential tiers of a market.
    split_units: tuple[str, ...] = ("impressions", "clicks")
    # Number of potential tiers a market is assumed to split into.
    split_parts: int = 2
    # Unit weighted by each geo's share of a market's prescribers.
    weight_unit: str = "GRP"

    # Channel substring (case-sensitive) that marks new-to-brand prescriptions.
    nbrx_token: str = "nbrx"
    # Channel substring (case-sensitive) that marks continuing prescriptions.
    cbrx_token: str = "cbrx"
    # Calibration window: start included, end excluded.
    calibration_start: date = date(2021, 7, 1)
    calibration_end: date = date(2023, 1, 1)

    # Semesters whose planned budget is replaced by actual digital spend.
    override_semesters: tuple[str, ...] = ("H22022",)
    # Source label of budget lines replaced by actuals.
    cleaned_source: str = "Cleaned data"

    # Parent product -> child products (budget rates are copied to each child).
    product_parents: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: _frozen({"Resp": ("AM", "NP")})
    )
    # (product, parent touchpoint) -> leaf touchpoints that receive its rate.
    subtactic_fanout: Mapping[tuple[str, str], tuple[str, ...]] = field(
        default_factory=lambda: _frozen(
            {("AM", "detailing"): ("detailing_excl_pulm_sf", "detailing_pulm_sf")}
        )
    )
    # Leaf touchpoint -> parent touchpoint, applied to every product when
    # execution is rolled up to budget grain.
    subtactic_parent: Mapping[str, str] = field(
        default_factory=lambda: _frozen(
            {"detailing_excl_pulm_sf": "detailing", "detailing_pulm_sf": "detailing"}
        )
    )

    # Channels summed into the derived total channel, and its name.
    total_channel_members: tuple[str, ...] = ("cbrx", "nbrx_old")
    total_channel: str = "trx"

    # Constants stamped on every activity fact.
    response_geo: str = "usa"
    campaign: str = "unknown"
    # Metric of allocated spend rows.
    spend_metric: str = "spend_value"
    # Touchpoint whose values are rounded to whole prescriptions.
    rounded_touchpoint: str = "prescriptions"

    # Touchpoints with a spend column of their own in the media-mix panel.
    panel_touchpoints: tuple[str, ...] = (
        "detailing",
        "samples",
        "rte",
        "lunch_learn",
        "speaker_program",
        "frm_visit",
        "direct_mail",
        "email",
        "tv",
        "display",
        "search",
        "social",
        "online_video",
    )

    # Largest row count a side may have to be broadcast to every executor.
    broadcast_max_rows: int = 1_000_000

    @property
    def child_to_parent_product(self) -> dict[str, str]:
        return {c: p for p, children in self.product_parents.items() for c in children}


DEFAULT_RULES = Rules()
