"""Item forecasts spread to customers, and scalers of items without training rows."""

import datetime as dt

import pytest
from dayfold.plans.warehouse import monthly_customer_amounts


def test_customer_amounts_add_up_to_forecast_quantities(spark):
    day = dt.date(2025, 5, 1)
    lines = spark.createDataFrame([
        (1, 10, day, 3.0, 30.0), (1, 11, day, 1.0, 10.0), (1, 11, day, -9.0, -90.0),  # a large credit
        (2, 10, dt.date(2023, 1, 5), 2.0, 8.0),  # has rested for two years
        (2, 12, dt.date(2022, 1, 5), 2.0, 8.0),
    ], "ItemKey long, CustomerKey long, Date date, Quantity double, AmountUsd double")
    forecast = spark.createDataFrame([(1, dt.date(2025, 6, 1), 8.0), (1, dt.date(2025, 6, 2), 8.0), (2, dt.date(2025, 7, 1), 5.0)],
                                     "ItemKey long, Date date, Quantity double")
    rows = {(r["ItemKey"], r["CustomerKey"], r["YearMonth"]): r["FORECASTSALESAMOUNT"]
            for r in monthly_customer_amounts(forecast, lines).collect()}
    assert rows == {(1, 10, "202506"): pytest.approx(120.0), (1, 11, "202506"): pytest.approx(40.0),
                    (2, 10, "202507"): pytest.approx(20.0)}
