import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("fleetpulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sample_dir():
    return f"{DATA_ROOT}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir():
    return f"{DATA_ROOT}/odd"


FACT_SCHEMA = (
    "ts timestamp_ntz, day date, city string, mobile string, gmv decimal(18,6), rides decimal(18,6), "
    "total_pings decimal(18,6), accepted_pings decimal(18,6), rider_busy_pings decimal(18,6), "
    "rider_rejected decimal(18,6), net_orders decimal(18,6), login_hrs decimal(18,6)"
)

# Golden rider-day facts: a small hand-checkable fleet over 2024-01-03..2024-01-10
# with gaps, a negative day, a zero-activity rider and completion above accepted.
GOLDEN_ROWS = """\
2024-01-03,bangalore,r1,9999,10,10,0,8
2024-01-04,bangalore,r1,800,10,8,1,8
2024-01-04,chennai,r4,1500,12,12,0,9
2024-01-07,bangalore,r1,700,8,7,0,7
2024-01-07,chennai,r4,-50,1,0,0,1
2024-01-09,bangalore,r1,1000,10,9,1,8
2024-01-09,bangalore,r2,1000,10,9,0,8
2024-01-09,chennai,r4,1200,10,9,0,9
2024-01-09,hyderabad,r6,500,5,5,0,5
2024-01-10,bangalore,r1,1500.5,14,13,1,9
2024-01-10,bangalore,r2,1003,15,14,2,7.5
2024-01-10,bangalore,r3,0,0,0,3,1.5
2024-01-10,chennai,r4,901,12,8,4,8
2024-01-10,hyderabad,r6,0,0,2,0,0.5
"""


def golden_facts(spark, rows=GOLDEN_ROWS):
    import datetime as dt

    data = []
    for line in rows.strip().splitlines():
        day, city, mobile, gmv, acc, net, rej, login = line.split(",")
        d = dt.date.fromisoformat(day)
        data.append(
            (
                dt.datetime(d.year, d.month, d.day),
                d,
                city,
                mobile,
                Decimal(gmv),
                None,
                None,
                Decimal(acc),
                None,
                Decimal(rej),
                Decimal(net),
                Decimal(login),
            )
        )
    return spark.createDataFrame(data, FACT_SCHEMA)


@pytest.fixture(scope="session")
def golden(spark):
    return golden_facts(spark)
