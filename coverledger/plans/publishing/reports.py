"""The eight daily reports of a run, keyed by name."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from threading import Lock

from pyspark.sql import DataFrame

from coverledger.config import Settings
from coverledger.plans.commissions.detail import sales_detail
from coverledger.plans.commissions.pricing import filter_report_month
from coverledger.plans.renewals.follow_up import (
    renewal_by_director,
    renewal_by_manager,
    renewal_detail,
)
from coverledger.plans.trackers.agents import agent_tracker
from coverledger.plans.trackers.directors import channel_tracker, director_tracker
from coverledger.plans.trackers.managers import manager_tracker
from coverledger.sources.storage import materialize
from coverledger.sources.tables import Inputs


class Reports(Mapping[str, DataFrame]):
    """Thread-safe mapping of lazily built reports, unsorted and with exact numeric values.

    With ``share_work``, shared intermediate results are computed once and materialized: the month's sales,
    the director tracker and the renewal detail.
    """

    def __init__(
        self, inputs: Inputs, settings: Settings, share_work: bool = False
    ) -> None:
        get_month_sales = _memoize(
            lambda: filter_report_month(inputs.sales, settings), share_work
        )
        get_director_tracker = _memoize(
            lambda: director_tracker(get_month_inputs(), settings), share_work
        )
        get_renewal_detail = _memoize(
            lambda: renewal_detail(inputs.sales, inputs.roster, settings), share_work
        )

        def get_month_inputs() -> Inputs:
            return inputs._replace(sales=get_month_sales())

        self._builders: dict[str, Callable[[], DataFrame]] = {
            "sales_detail": lambda: sales_detail(get_month_inputs(), settings),
            "agent_tracker": lambda: agent_tracker(get_month_inputs(), settings),
            "manager_tracker": lambda: manager_tracker(get_month_inputs(), settings),
            "director_tracker": get_director_tracker,
            "channel_tracker": lambda: channel_tracker(
                get_director_tracker(), settings
            ),
            "renewal_detail": get_renewal_detail,
            "renewal_by_manager": lambda: renewal_by_manager(
                get_renewal_detail(), inputs.roster, settings
            ),
            "renewal_by_director": lambda: renewal_by_director(
                get_renewal_detail(), inputs.roster, settings
            ),
        }

    def __getitem__(self, name: str) -> DataFrame:
        return self._builders[name]()

    def __contains__(self, name: object) -> bool:
        return name in self._builders

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


def _memoize(
    build: Callable[[], DataFrame], should_materialize: bool
) -> Callable[[], DataFrame]:
    lock, cache = Lock(), []

    def get_or_build() -> DataFrame:
        with lock:
            if not cache:
                cache.append(materialize(build()) if should_materialize else build())
        return cache[0]

    return get_or_build
