"""Registry of price and product reports, keyed by name. Each report takes the usable rows of a staging table."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfline.identity import links
from shelfline.pricing import market, offers
from shelfline.warehouse.history import attribute_versions

Report = Callable[[DataFrame], DataFrame]


def _on_closing_prices(report: Report) -> Report:
    return lambda df: report(offers.closing_prices(df))


REPORTS: dict[str, Report] = {
    "closing-prices": offers.closing_prices,
    "price-changes": _on_closing_prices(offers.price_changes),
    "price-spikes": _on_closing_prices(offers.spikes),
    "stockouts": _on_closing_prices(offers.stockouts),
    "inflated-discounts": _on_closing_prices(offers.inflated_discounts),
    "price-index": _on_closing_prices(market.chained_price_index),
    "assortment": _on_closing_prices(market.assortment_turnover),
    "cheapest-sellers": _on_closing_prices(market.compare_sellers),
    "best-deals": market.best_deals,
    "unit-prices": market.unit_prices,
    "product-history": attribute_versions,
    "product-groups": links.identity_groups,
}
