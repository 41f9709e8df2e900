"""Reports come in their stated order: a minus sign means falling, with nulls last; else rising, nulls first."""

import os

import pytest

from shopfloor import jobs

ORDERS = {
    "sales_percentage": "-total_sales store_key",
    "currency_sales": "-total_sales currency_code",
    "total_quantity_sold": "-total_quantity_sold product_name",
    "category_total_sales": "-total_sales category",
    "total_profit": "-total_profit product_name",
    "country_state_total_sales": "-total_sales country state",
    "store_location_sales": "-total_sales -average_sales_per_store country state",
    "age_distribution": "age",
    "age_group": "age_range",
    "profit_by_category": "-total_profit category",
    "brand_units_and_profit": "-total_profit brand",
    "category_share_of_units": "-total_sales category",
    "subcategory_units": "category_key subcategory_key category subcategory",
    "yearly_category_units": "order_year category",
    "monthly_units": "order_year order_month",
    "profit_by_store_location": "-total_profit country state",
    "top_customers_by_profit": "rank",
    "top_stores_per_country": "country rank",
    "units_by_customer_country": "-total_sales continent country",
    "units_by_age_band": "age_range",
    "age_band_by_gender": "age_range gender",
    "customer_age_by_country": "country age_range",
    "local_currency_revenue": "currency_code order_year",
    "delivery_lead_days": "lead_days",
    "orphan_order_lines": "dimension key",
    "late_arrivals": "days_late",
    "rate_coverage": "currency_code order_year",
    "delivery_lead_by_country": "customer_country",
    "store_opening_cohorts": "country open_year",
    "repeat_customers": "customer_country",
}


def place(row, columns):
    values = [(c, row[c.lstrip("-")]) for c in columns]
    return [(v is None, 0 if v is None else -v) if c.startswith("-") else (v is not None, v if v is not None else 0) for c, v in values]


@pytest.mark.parametrize("name", sorted(ORDERS))
def test_rows_are_in_order(spark, data_root, name):
    rows = getattr(jobs, name)(spark, os.path.join(data_root, "odd")).collect()
    places = [place(r, ORDERS[name].split()) for r in rows]
    assert len(rows) > 3 and places == sorted(places)
