"""Loading the click-stream tables of a data folder into the inputs the jobs share."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tallystream.operators import blacklist as bl
from tallystream.operators.parse import click_parse_rejects, parse_clicks
from tallystream.session import prepare_session
from tallystream.sources import tables


@dataclass
class ClickInputs:
    """The click log and stored state tables of one data folder, read lazily."""

    spark: SparkSession
    base_dir: str
    threshold: int = bl.DEFAULT_THRESHOLD
    _cache: dict = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        prepare_session(self.spark)

    def table(self, name: str) -> DataFrame:
        return tables.load_table(self.spark, self.base_dir, name)

    @property
    def log(self) -> DataFrame:
        return self.table("ad_click_log")

    @property
    def cities(self) -> DataFrame:
        return self.table("ad_city")

    @property
    def listed(self) -> DataFrame:
        return tables.black_list(self.spark, self.base_dir)

    @property
    def stored_users(self) -> DataFrame:
        return tables.stored_user_totals(self.spark, self.base_dir)

    @property
    def stored_areas(self) -> DataFrame:
        return tables.stored_area_totals(self.spark, self.base_dir)

    @property
    def clicks(self) -> DataFrame:
        if "clicks" not in self._cache:
            self._cache["clicks"] = parse_clicks(self.log)
        return self._cache["clicks"]

    @property
    def rejects(self) -> DataFrame:
        return click_parse_rejects(self.log)

    @property
    def replay(self) -> bl.Replay:
        if "replay" not in self._cache:
            self._cache["replay"] = bl.replay(
                self.clicks, self.listed, self.stored_users, self.threshold
            )
        return self._cache["replay"]

    @property
    def accepted(self) -> DataFrame:
        return self.replay.accepted
