import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from tablemill.functions import dates, lists, text
from tests.support import utc_timestamp

LONG_LIST = ['a "b" \\ c'] * 20_000


def test_dates_use_utc_and_decades_round_down(spark):
    input_df = spark.createDataFrame(
        [(utc_timestamp(hours=23), 1999), (utc_timestamp(-30_000, hours=1), -5)],
        "moment timestamp, year bigint",
    )
    result_df = input_df.select(
        dates.utc_date(F.col("moment")), dates.decade(F.col("year"))
    )
    assert dict(result_df.collect()) == {
        date(2025, 1, 1): 1990,
        utc_timestamp(-30_000).date(): -10,
    }
