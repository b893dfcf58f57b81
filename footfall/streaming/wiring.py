"""Registry of streaming jobs with their input streams and side tables."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from footfall.database import Database
from footfall.sources.tables import Warehouse
from footfall.streaming.ad_job import AdClickJob
from footfall.streaming.blacklist import BlacklistJob
from footfall.streaming.conversions import ConversionsJob
from footfall.streaming.feeds import CleanFeedJob, DistinctClicksJob
from footfall.streaming.job import StreamJob, TableReader
from footfall.streaming.page_flow import PageFlowJob
from footfall.streaming.replay import ACTIONS, MESSAGES
from footfall.streaming.running_counts import AdStatJob, TopAdsJob, TopProductsJob
from footfall.streaming.service import AdClickService, TrendHistoryService
from footfall.streaming.trends import MinuteHistoryJob, TrendJob
from footfall.streaming.visits import SessionVisitsJob


class StreamJobSpec(NamedTuple):
    """A job class, its ordered input streams, and a factory for its extra constructor arguments."""

    job_type: type[StreamJob]
    inputs: list[str]
    side_tables: Callable[[Warehouse], list] = lambda shop: []

    def make(self, shop: Warehouse, folder: str) -> StreamJob:
        """Create the job, storing its tables and checkpoints under `folder`."""
        return self.job_type(shop.spark, folder, *self.side_tables(shop))


def _get_blacklist_readers(shop: Warehouse) -> list[TableReader]:
    return [partial(shop.read, "ad_blacklist")]


STREAM_JOBS = {
    "ads": StreamJobSpec(
        AdClickJob, [MESSAGES], lambda shop: [shop.blacklist, shop.carryover]
    ),
    "ad-service": StreamJobSpec(
        AdClickService,
        [MESSAGES],
        lambda shop: [Database.from_settings(shop.spark), shop.carryover],
    ),
    "trend-service": StreamJobSpec(
        TrendHistoryService,
        [MESSAGES],
        lambda shop: [
            Database.from_settings(shop.spark),
            shop.blacklist,
            shop.carryover,
        ],
    ),
    "blacklist": StreamJobSpec(
        BlacklistJob, [MESSAGES], lambda shop: [shop.blacklist, shop.carryover]
    ),
    "clean-clicks": StreamJobSpec(CleanFeedJob, [MESSAGES], _get_blacklist_readers),
    "distinct-clicks": StreamJobSpec(DistinctClicksJob, [MESSAGES]),
    "ad-stat": StreamJobSpec(AdStatJob, [MESSAGES], _get_blacklist_readers),
    "top-ads": StreamJobSpec(TopAdsJob, [MESSAGES], _get_blacklist_readers),
    "ad-trend": StreamJobSpec(TrendJob, [MESSAGES], _get_blacklist_readers),
    "ad-history": StreamJobSpec(MinuteHistoryJob, [MESSAGES], _get_blacklist_readers),
    "visits": StreamJobSpec(SessionVisitsJob, [ACTIONS]),
    "page-flow": StreamJobSpec(PageFlowJob, [ACTIONS]),
    "top-products": StreamJobSpec(
        TopProductsJob, [ACTIONS], lambda shop: [shop.cities, shop.products]
    ),
    "conversions": StreamJobSpec(ConversionsJob, [MESSAGES, ACTIONS]),
}
